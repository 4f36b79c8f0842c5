-- Reporting ids missing from the registry.
SELECT vid, COUNT(*) AS n_reports, MIN(time) AS first_time, MAX(time) AS last_time
FROM vehicle_reports r WHERE NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.vid = CAST(r.vid AS BIGINT))
GROUP BY vid
