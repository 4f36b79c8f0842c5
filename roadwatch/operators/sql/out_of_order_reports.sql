-- Reports that arrived after a later-timed report of the same vehicle.
WITH f AS (
  SELECT time, vid, seg, arrived,
         MAX(time) OVER (PARTITION BY vid ORDER BY arrived RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE TIES) AS m,
         COUNT(*) OVER (PARTITION BY vid ORDER BY arrived RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c_incl,
         COUNT(*) OVER (PARTITION BY vid ORDER BY arrived RANGE BETWEEN CURRENT ROW AND CURRENT ROW) AS c_ties
  FROM vehicle_reports
), g AS (
  SELECT time, vid, seg, arrived,
         MAX(time) OVER (PARTITION BY vid ORDER BY epoch_us(arrived) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
  FROM vehicle_reports
)
SELECT time, vid, seg, arrived, frontier - time AS behind FROM g WHERE frontier - time > 0
