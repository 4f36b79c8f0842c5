-- Accident incidents: overlapping alerts of one stopped vehicle at one spot merged (30 s gap).
WITH assigned AS (
  SELECT p.*, (CAST(FLOOR(time / 30.0) AS BIGINT) - k) * 30 AS window_start
  FROM vehicle_reports p, range(4) AS slides(k) WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL AND spd = 0
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY vid, window_start ORDER BY time, pos, xway, dir, seg) AS rn FROM assigned
), alerts AS (
  SELECT a.time AS time1, b.time AS time2, a.vid, a.xway, a.seg, a.dir, a.pos
  FROM ranked a JOIN ranked b ON a.vid = b.vid AND a.window_start = b.window_start
  WHERE a.rn = 1 AND b.rn = 4 AND a.pos = b.pos
), reach AS (
  SELECT *, MAX(time2) OVER (PARTITION BY vid, xway, dir, seg, pos ORDER BY time1, time2
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM alerts
), marked AS (
  SELECT *, CASE WHEN prev_end IS NOT NULL AND time1 <= prev_end + 30 THEN 0 ELSE 1 END AS opens FROM reach
), numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY vid, xway, dir, seg, pos ORDER BY time1, time2
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS incident
  FROM marked
)
SELECT vid, xway, dir, seg, pos, MIN(time1) AS start_time, MAX(time2) AS end_time, COUNT(*) AS n_alerts
FROM numbered GROUP BY vid, xway, dir, seg, pos, incident
