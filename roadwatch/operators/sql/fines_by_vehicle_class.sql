-- Fine and alert counts per normalised vehicle class; unregistered and unclassified apart.
WITH marked AS (
  SELECT *, CASE WHEN time - LAG(time) OVER (PARTITION BY vid ORDER BY time) <= 60 THEN 0 ELSE 1 END AS opens
  FROM vehicle_reports WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL AND seg BETWEEN 52 AND 56
), numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY vid ORDER BY time) AS sid FROM marked
), sessions AS (
  SELECT vid, MIN(time) AS time1, MAX(time) AS time2, MAX(pos) - MIN(pos) AS dist,
         ARG_MAX(xway, (time, pos, xway, dir, seg)) AS xway, ARG_MAX(dir, (time, pos, xway, dir, seg)) AS dir,
         BOOL_OR(lane IN (0, 4)) AS used_ramp
  FROM numbered GROUP BY vid, sid
), speeds AS (
  SELECT time1, time2, vid, xway, dir,
         CASE WHEN time2 > time1 THEN dist / CAST(time2 - time1 AS DOUBLE) * CAST(2.237 AS DOUBLE)
              WHEN dist > 0 THEN CAST('Infinity' AS DOUBLE) END AS avg_spd
  FROM sessions WHERE NOT used_ramp
),
avg_fines AS (
  SELECT * FROM speeds WHERE avg_spd > 60
),
assigned AS (
  SELECT p.*, (CAST(FLOOR(time / 30.0) AS BIGINT) - k) * 30 AS window_start
  FROM vehicle_reports p, range(4) AS slides(k) WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL AND spd = 0
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY vid, window_start ORDER BY time, pos, xway, dir, seg) AS rn FROM assigned
),
accident_alerts AS (
  SELECT a.time AS time1, b.time AS time2, a.vid, a.xway, a.seg, a.dir, a.pos
  FROM ranked a JOIN ranked b ON a.vid = b.vid AND a.window_start = b.window_start
  WHERE a.rn = 1 AND b.rn = 4 AND a.pos = b.pos
),
speed_rows AS (
  SELECT time, vid, xway, seg, dir, spd FROM vehicle_reports
  WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL AND spd > 90
), tagged AS (
  SELECT 'speedfines' AS result, time AS time1, CAST(NULL AS BIGINT) AS time2, vid, xway, seg, dir, spd,
         CAST(NULL AS BIGINT) AS pos, CAST(NULL AS DOUBLE) AS avg_spd FROM speed_rows
  UNION ALL
  SELECT 'avgspeedfines', time1, time2, vid, xway, CAST(NULL AS INT), dir, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), avg_spd
  FROM avg_fines
  UNION ALL
  SELECT 'accidents', time1, time2, vid, xway, seg, dir, CAST(NULL AS BIGINT), pos, CAST(NULL AS DOUBLE) FROM accident_alerts
),
classed AS (
  SELECT t.result, t.vid,
         CASE WHEN v.vid IS NULL THEN 'unregistered'
              WHEN v.vehicle_class IS NULL THEN 'unknown'
              ELSE lower(regexp_replace(v.vehicle_class, '^\s+|\s+$', '', 'g')) END AS vehicle_class
  FROM tagged t LEFT JOIN vehicles v ON CAST(v.vid AS BIGINT) = CAST(t.vid AS BIGINT)
)
SELECT vehicle_class,
       COUNT(*) FILTER (WHERE result = 'speedfines') AS n_speed_fines,
       COUNT(*) FILTER (WHERE result = 'avgspeedfines') AS n_avg_speed_fines,
       COUNT(*) FILTER (WHERE result = 'accidents') AS n_accidents,
       COUNT(DISTINCT vid) AS n_vehicles
FROM classed GROUP BY vehicle_class
