-- Average-speed fines: ramp-free zone sessions averaging above 60 mph.
WITH marked AS (
  SELECT *, CASE WHEN time - LAG(time) OVER (PARTITION BY vid ORDER BY time) <= 60 THEN 0 ELSE 1 END AS opens
  FROM vehicle_reports WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL AND seg BETWEEN 52 AND 56
), numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY vid ORDER BY time) AS sid FROM marked
), sessions AS (
  SELECT vid, MIN(time) AS time1, MAX(time) AS time2, MAX(pos) - MIN(pos) AS dist,
         ARG_MAX(xway, (time, pos, xway, dir, seg)) AS xway, ARG_MAX(dir, (time, pos, xway, dir, seg)) AS dir,
         BOOL_OR(lane IN (0, 4)) AS used_ramp
  FROM numbered GROUP BY vid, sid
), speeds AS (
  SELECT time1, time2, vid, xway, dir,
         CASE WHEN time2 > time1 THEN dist / CAST(time2 - time1 AS DOUBLE) * CAST(2.237 AS DOUBLE)
              WHEN dist > 0 THEN CAST('Infinity' AS DOUBLE) END AS avg_spd
  FROM sessions WHERE NOT used_ramp
)
SELECT * FROM speeds WHERE avg_spd > 60
