-- Ids grouped by shared normalised plate.
WITH p AS (SELECT vid, regexp_replace(upper(regexp_replace(plate, '^\s+|\s+$', '', 'g')), '[\s-]+', '-', 'g') AS plate FROM vehicles WHERE plate IS NOT NULL)
SELECT vid, MIN(vid) OVER (PARTITION BY plate) AS group_id, COUNT(*) OVER (PARTITION BY plate) AS group_size FROM p
