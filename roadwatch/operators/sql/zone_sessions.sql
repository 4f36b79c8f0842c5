-- Sessions of valid reports in segments 52-56 per vehicle, split at gaps over 60 s.
WITH marked AS (
  SELECT *, CASE WHEN time - LAG(time) OVER (PARTITION BY vid ORDER BY time) <= 60 THEN 0 ELSE 1 END AS opens
  FROM vehicle_reports WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL AND seg BETWEEN 52 AND 56
), numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY vid ORDER BY time) AS sid FROM marked
)
SELECT vid, MIN(time) AS time1, MAX(time) AS time2, MIN(pos) AS min_pos, MAX(pos) AS max_pos,
       ARG_MAX(xway, (time, pos, xway, dir, seg)) AS xway, ARG_MAX(dir, (time, pos, xway, dir, seg)) AS dir,
       BOOL_OR(lane IN (0, 4)) AS used_ramp, COUNT(*) AS n_reports
FROM numbered GROUP BY vid, sid
