-- Reports per expressway, direction and lane.
WITH g AS (SELECT xway, dir, lane, COUNT(*) AS n_reports, COUNT(DISTINCT vid) AS n_vehicles
           FROM vehicle_reports WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL GROUP BY ALL)
SELECT *, n_reports / CAST(SUM(n_reports) OVER (PARTITION BY xway, dir) AS DOUBLE) AS share FROM g
