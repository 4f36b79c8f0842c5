-- Dense and slow segment-minutes on the modelled roads.
SELECT * FROM (
  SELECT xway, dir, seg, CAST(FLOOR(time / 60.0) AS BIGINT) AS minute, COUNT(*) AS n_reports,
         COUNT(DISTINCT vid) AS n_vehicles, AVG(CAST(spd AS DOUBLE)) AS avg_spd, COUNT(*) FILTER (WHERE spd = 0) AS n_stopped
  FROM vehicle_reports WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL AND xway BETWEEN 0 AND 9 AND dir IN (0, 1) AND seg BETWEEN 0 AND 99 GROUP BY ALL
) s WHERE avg_spd < 40 AND n_vehicles >= 3
