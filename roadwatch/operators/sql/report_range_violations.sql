-- Reports with missing fields or values outside the road model.
WITH c AS (
  SELECT time, vid, spd, xway, lane, dir, seg, pos, list_filter([
    CASE WHEN time IS NULL OR vid IS NULL OR spd IS NULL OR xway IS NULL OR lane IS NULL OR dir IS NULL
              OR seg IS NULL OR pos IS NULL THEN 'null_field' END,
    CASE WHEN xway NOT BETWEEN 0 AND 9 THEN 'xway' END,
    CASE WHEN lane NOT BETWEEN 0 AND 4 THEN 'lane' END,
    CASE WHEN dir NOT IN (0, 1) THEN 'dir' END,
    CASE WHEN seg NOT BETWEEN 0 AND 99 THEN 'seg' END,
    CASE WHEN pos NOT BETWEEN 0 AND 160899 THEN 'pos' END,
    CASE WHEN spd < 0 OR spd > 200 THEN 'spd' END,
    CASE WHEN seg <> CAST(FLOOR(pos / 1609.0) AS BIGINT) THEN 'seg_mismatch' END
  ], lambda x: x IS NOT NULL) AS problems FROM vehicle_reports
)
SELECT * FROM c WHERE len(problems) > 0
