-- Runs of at least four consecutive reports of a vehicle stopped at one position.
WITH valid AS (
  SELECT * FROM vehicle_reports
  WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
), ordered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY vid ORDER BY time, pos, xway, dir, seg, spd, lane) AS rn FROM valid
), marked AS (
  SELECT *, CASE WHEN spd = 0 AND LAG(spd) OVER w = 0 AND LAG(xway) OVER w = xway AND LAG(dir) OVER w = dir
                      AND LAG(pos) OVER w = pos THEN 0 ELSE 1 END AS opens
  FROM ordered WINDOW w AS (PARTITION BY vid ORDER BY rn)
), runs AS (
  SELECT *, SUM(opens) OVER (PARTITION BY vid ORDER BY rn) AS run FROM marked
)
SELECT vid, ARG_MIN(time, rn) AS time1, ARG_MAX(time, rn) AS time2, ARG_MIN(xway, rn) AS xway, ARG_MIN(dir, rn) AS dir,
       ARG_MIN(pos, rn) AS pos, ARG_MIN(seg, rn) AS seg, COUNT(*) AS n_reports
FROM runs WHERE spd = 0 GROUP BY vid, run HAVING COUNT(*) >= 4
