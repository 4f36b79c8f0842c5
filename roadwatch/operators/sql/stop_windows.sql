-- Stopped reports per vehicle and sliding window, positions in report order.
WITH assigned AS (
  SELECT p.*, (CAST(FLOOR(time / 30.0) AS BIGINT) - k) * 30 AS window_start
  FROM vehicle_reports p, range(4) AS slides(k) WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL AND spd = 0
)
SELECT vid, window_start, window_start + 120 AS window_end, COUNT(*) AS n_stopped,
       LIST(pos ORDER BY time, pos, xway, dir, seg) AS positions
FROM assigned GROUP BY vid, window_start
