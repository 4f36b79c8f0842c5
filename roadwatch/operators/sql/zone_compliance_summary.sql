-- Per zone: sessions measured, sessions voided by ramp use, fines, and the fine rate.
WITH zoned AS (
  SELECT z.zone_id, z.limit_mph, r.*
  FROM vehicle_reports r JOIN speed_zones z
    ON r.seg BETWEEN z.first_seg AND z.last_seg
   AND (z.xway IS NULL OR z.xway = r.xway) AND (z.dir IS NULL OR z.dir = r.dir)
  WHERE r.time IS NOT NULL AND r.vid IS NOT NULL AND r.spd IS NOT NULL AND r.xway IS NOT NULL AND r.lane IS NOT NULL AND r.dir IS NOT NULL AND r.seg IS NOT NULL AND r.pos IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN time - LAG(time) OVER (PARTITION BY zone_id, vid ORDER BY time) <= 60 THEN 0 ELSE 1 END AS opens
  FROM zoned
), numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY zone_id, vid ORDER BY time) AS sid FROM marked
), sessions AS (
  SELECT zone_id, limit_mph, vid, MIN(time) AS time1, MAX(time) AS time2, MAX(pos) - MIN(pos) AS dist,
         BOOL_OR(lane IN (0, 4)) AS used_ramp
  FROM numbered GROUP BY zone_id, limit_mph, vid, sid
), speeds AS (
  SELECT zone_id, used_ramp,
         CASE WHEN time2 > time1 THEN dist / CAST(time2 - time1 AS DOUBLE) * CAST(2.237 AS DOUBLE)
              WHEN dist > 0 THEN CAST('Infinity' AS DOUBLE) END AS avg_spd,
         limit_mph
  FROM sessions
), per_zone AS (
  SELECT zone_id, COUNT(*) AS n_sessions, COUNT(*) FILTER (WHERE used_ramp) AS n_ramp,
         COUNT(*) FILTER (WHERE NOT used_ramp AND avg_spd > limit_mph) AS n_fines
  FROM speeds GROUP BY zone_id
)
SELECT z.zone_id, z.name, z.limit_mph,
       COALESCE(p.n_sessions, 0) AS n_sessions, COALESCE(p.n_ramp, 0) AS n_ramp, COALESCE(p.n_fines, 0) AS n_fines,
       CASE WHEN COALESCE(p.n_sessions, 0) - COALESCE(p.n_ramp, 0) <> 0
            THEN COALESCE(p.n_fines, 0) / CAST(COALESCE(p.n_sessions, 0) - COALESCE(p.n_ramp, 0) AS DOUBLE) END AS fine_rate
FROM speed_zones z LEFT JOIN per_zone p ON p.zone_id = z.zone_id
