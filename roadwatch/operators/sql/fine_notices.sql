-- Speed fines with registry plate, class and fleet.
SELECT f.time, f.vid, f.xway, f.seg, f.dir, f.spd,
       CASE WHEN v.plate IS NOT NULL THEN regexp_replace(upper(regexp_replace(v.plate, '^\s+|\s+$', '', 'g')), '[\s-]+', '-', 'g') END AS plate,
       lower(regexp_replace(v.vehicle_class, '^\s+|\s+$', '', 'g')) AS vehicle_class, v.fleet,
       v.vid IS NOT NULL AS registered
FROM (SELECT * FROM vehicle_reports WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL AND spd > 90) f LEFT JOIN vehicles v ON v.vid = CAST(f.vid AS BIGINT)
