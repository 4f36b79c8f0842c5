-- Speed fines: valid reports strictly above 90 mph, one row per report.
SELECT time, vid, xway, seg, dir, spd FROM vehicle_reports
WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL AND spd > 90
