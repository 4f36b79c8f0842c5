-- Segment entries with tolls by the vehicles of the minute before, and running balances.
WITH v AS (
  SELECT DISTINCT vid, time, xway, dir, seg, CAST(FLOOR(time / 60.0) AS BIGINT) AS minute
  FROM vehicle_reports WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
), marked AS (SELECT *, LAG(time) OVER (PARTITION BY vid, xway, dir, seg ORDER BY time) AS before FROM v),
busy AS (SELECT xway, dir, seg, minute, COUNT(DISTINCT vid) AS n FROM v GROUP BY ALL),
charged AS (
  SELECT m.vid, m.time, m.xway, m.dir, m.seg, 2 * COALESCE(n, 0) * COALESCE(n, 0) AS toll_cents
  FROM marked m LEFT JOIN busy b ON b.xway = m.xway AND b.dir = m.dir AND b.seg = m.seg AND b.minute = m.minute - 1
  WHERE before IS NULL OR time - before > 60
)
SELECT *, CAST(SUM(toll_cents) OVER (PARTITION BY vid ORDER BY time, xway, dir, seg) AS BIGINT) AS balance_cents FROM charged
