-- First and fourth stopped report of every 120 s window sliding by 30 s.
WITH assigned AS (
  SELECT p.*, (CAST(FLOOR(time / 30.0) AS BIGINT) - k) * 30 AS window_start
  FROM vehicle_reports p, range(4) AS slides(k) WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL AND spd = 0
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY vid, window_start ORDER BY time, pos, xway, dir, seg) AS rn FROM assigned
)
SELECT a.vid, a.window_start, a.time AS first_time, a.xway AS first_xway, a.seg AS first_seg, a.dir AS first_dir,
       a.pos AS first_pos, b.time AS fourth_time, b.pos AS fourth_pos, b.pos = a.pos AS same_pos
FROM ranked a LEFT JOIN ranked b ON a.vid = b.vid AND a.window_start = b.window_start AND b.rn = 4
WHERE a.rn = 1
