-- Trips between road stretches in blocks that widen until five vehicles share them.
WITH marked AS (
  SELECT *, CASE WHEN time - LAG(time) OVER (PARTITION BY vid ORDER BY time) <= 60 THEN 0 ELSE 1 END AS opens
  FROM vehicle_reports WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
), numbered AS (SELECT *, SUM(opens) OVER (PARTITION BY vid ORDER BY time) AS tid FROM marked),
trips AS (
  SELECT vid, tid, ARG_MIN(xway, (time, pos, xway, dir, seg)) AS xway, ARG_MIN(dir, (time, pos, xway, dir, seg)) AS dir,
         ARG_MIN(seg, (time, pos, xway, dir, seg)) AS first, ARG_MAX(seg, (time, pos, xway, dir, seg)) AS last, MIN(time) AS start
  FROM numbered GROUP BY vid, tid
), blocks(level, b, h) AS (VALUES (1, 5, 1), (2, 25, 6), (3, 100, 24)),
placed AS (
  SELECT *, CAST(b * FLOOR(first / b) AS INT) AS from_seg, CAST(b * FLOOR(last / b) AS INT) AS to_seg, CAST(h * FLOOR(start / (3600.0 * h)) AS BIGINT) AS from_hour
  FROM trips, blocks
), one AS (SELECT *, COUNT(DISTINCT vid) OVER (PARTITION BY xway, dir, from_seg, to_seg, from_hour) AS n FROM placed WHERE level = 1),
two AS (
  SELECT *, COUNT(DISTINCT vid) OVER (PARTITION BY xway, dir, from_seg, to_seg, from_hour) AS n
  FROM placed WHERE level = 2 AND (vid, tid) IN (SELECT (vid, tid) FROM one WHERE n < 5)
), three AS (
  SELECT *, COUNT(DISTINCT vid) OVER (PARTITION BY xway, dir, from_seg, to_seg, from_hour) AS n
  FROM placed WHERE level = 3 AND (vid, tid) IN (SELECT (vid, tid) FROM two WHERE n < 5)
)
SELECT level, xway, dir, from_seg, to_seg, from_hour, COUNT(*) AS n_trips, COUNT(DISTINCT vid) AS n_vehicles
FROM (FROM one UNION ALL FROM two UNION ALL FROM three) WHERE n >= 5 GROUP BY ALL
