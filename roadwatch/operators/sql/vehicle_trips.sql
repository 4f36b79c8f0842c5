-- Trips per vehicle split at silences over 60 s.
WITH marked AS (
  SELECT *, CASE WHEN time - LAG(time) OVER (PARTITION BY vid ORDER BY time) <= 60 THEN 0 ELSE 1 END AS opens
  FROM vehicle_reports WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
), numbered AS (SELECT *, SUM(opens) OVER (PARTITION BY vid ORDER BY time) AS tid FROM marked)
SELECT vid, MIN(time) AS time1, MAX(time) AS time2, COUNT(*) AS n_reports,
       ARG_MIN(xway, (time, pos, xway, dir, seg)) AS first_xway, ARG_MIN(dir, (time, pos, xway, dir, seg)) AS first_dir,
       ARG_MIN(seg, (time, pos, xway, dir, seg)) AS first_seg, ARG_MIN(pos, (time, pos, xway, dir, seg)) AS first_pos,
       ARG_MAX(seg, (time, pos, xway, dir, seg)) AS last_seg, ARG_MAX(pos, (time, pos, xway, dir, seg)) AS last_pos,
       MAX(spd) AS max_spd
FROM numbered GROUP BY vid, tid
