-- Normalised plates held by two or more ids.
WITH p AS (SELECT vid, regexp_replace(upper(regexp_replace(plate, '^\s+|\s+$', '', 'g')), '[\s-]+', '-', 'g') AS plate FROM vehicles WHERE plate IS NOT NULL)
SELECT plate, COUNT(DISTINCT vid) AS n_vids, LIST(DISTINCT vid ORDER BY vid) AS vids
FROM p GROUP BY plate HAVING COUNT(DISTINCT vid) >= 2
