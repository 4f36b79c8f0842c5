-- Null fields restored from the nearest valid reports of the vehicle within 60 s on both sides.
WITH valid AS (
  SELECT vid, time AS known_at, MAX((pos, xway, dir, seg)) AS place FROM vehicle_reports
  WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL GROUP BY ALL
), asked AS (SELECT DISTINCT vid, time FROM vehicle_reports WHERE vid <> 0 AND (xway IS NULL OR dir IS NULL OR pos IS NULL)),
sides AS (
  SELECT q.vid, q.time, MAX(known_at) FILTER (known_at < time) AS ta, MIN(known_at) FILTER (known_at > time) AS tb,
         ARG_MAX(place, known_at) FILTER (known_at < time) AS a, ARG_MIN(place, known_at) FILTER (known_at > time) AS b
  FROM asked q JOIN valid v ON v.vid = q.vid AND v.known_at BETWEEN q.time - 60 AND q.time + 60 GROUP BY ALL
), near AS (
  SELECT vid, time, ta, tb, a[1] AS pos_a, b[1] AS pos_b, a[2] AS way, a[3] AS heading
  FROM sides WHERE ta IS NOT NULL AND tb IS NOT NULL AND a[2] = b[2] AND a[3] = b[3]
), placed AS (
  SELECT r.*, way, heading, COALESCE(r.pos, CAST(pos_a + FLOOR((pos_b - pos_a) * (r.time - ta) / (tb - ta)) AS BIGINT)) AS new_pos
  FROM vehicle_reports r LEFT JOIN near n
    ON n.vid = r.vid AND n.time = r.time AND COALESCE(r.xway, way) = way AND COALESCE(r.dir, heading) = heading
), restored AS (
  SELECT *, COALESCE(xway, way) AS new_xway, COALESCE(dir, heading) AS new_dir, COALESCE(seg, CAST(FLOOR(new_pos / 1609) AS INT)) AS new_seg FROM placed
)
SELECT time, vid, spd, new_xway AS xway, lane, new_dir AS dir, new_seg AS seg, new_pos AS pos, arrived,
       list_filter([CASE WHEN xway IS NULL AND new_xway IS NOT NULL THEN 'xway' END, CASE WHEN dir IS NULL AND new_dir IS NOT NULL THEN 'dir' END,
                    CASE WHEN seg IS NULL AND new_seg IS NOT NULL THEN 'seg' END, CASE WHEN pos IS NULL AND new_pos IS NOT NULL THEN 'pos' END], lambda x: x IS NOT NULL) AS repaired
FROM restored
