-- The ten ids with the most speed fines.
WITH c AS (SELECT vid, COUNT(*) AS n_speed_fines, MAX(spd) AS max_spd FROM vehicle_reports WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL AND spd > 90 GROUP BY vid)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_speed_fines DESC, vid) AS INT) AS rank, vid, n_speed_fines, max_spd
FROM c QUALIFY rank <= 10
