-- Vehicle ids reported at two or more places in one second.
WITH p AS (
  SELECT vid, time, COUNT(DISTINCT (xway, dir, pos)) AS places FROM vehicle_reports WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL GROUP BY vid, time
)
SELECT vid, COUNT(*) AS n_times, MAX(places) AS max_places FROM p WHERE places >= 2 GROUP BY vid
