-- Vehicle visits to a road segment: sessions per vehicle and segment with a 60 s gap.
WITH valid AS (
  SELECT * FROM vehicle_reports
  WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN time - LAG(time) OVER (PARTITION BY vid, xway, dir, seg ORDER BY time) <= 60 THEN 0 ELSE 1 END AS opens
  FROM valid
), numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY vid, xway, dir, seg ORDER BY time) AS visit FROM marked
)
SELECT vid, xway, dir, seg, MIN(time) AS entry_time, MAX(time) AS exit_time, COUNT(*) AS n_reports,
       MAX(time) - MIN(time) AS travel_s
FROM numbered GROUP BY vid, xway, dir, seg, visit
