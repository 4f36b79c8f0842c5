-- The registry normalised, with each record's problems.
WITH v AS (
  SELECT vid, CASE WHEN plate IS NOT NULL THEN regexp_replace(upper(regexp_replace(plate, '^\s+|\s+$', '', 'g')), '[\s-]+', '-', 'g') END AS plate,
         lower(regexp_replace(vehicle_class, '^\s+|\s+$', '', 'g')) AS cls, axles, registered_at, fleet FROM vehicles
), h AS (SELECT plate, COUNT(DISTINCT vid) AS holders FROM v WHERE plate IS NOT NULL GROUP BY plate)
SELECT vid, v.plate, CASE WHEN cls IN ('car', 'van', 'truck', 'bus', 'motorcycle') THEN cls END AS vehicle_class,
       axles, registered_at, fleet,
       list_filter([CASE WHEN v.plate IS NULL THEN 'plate_missing' END,
                    CASE WHEN holders > 1 THEN 'plate_shared' END,
                    CASE WHEN cls IS NULL OR cls NOT IN ('car', 'van', 'truck', 'bus', 'motorcycle') THEN 'class_missing' END,
                    CASE WHEN axles IS NULL THEN 'axles_missing' END], lambda x: x IS NOT NULL) AS problems
FROM v LEFT JOIN h ON v.plate = h.plate
