-- Average-speed fines for every zone of the zone table: each zone's own segments, roads and limit.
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
         ARG_MAX(xway, (time, pos, xway, dir, seg)) AS xway, ARG_MAX(dir, (time, pos, xway, dir, seg)) AS dir,
         BOOL_OR(lane IN (0, 4)) AS used_ramp
  FROM numbered GROUP BY zone_id, limit_mph, vid, sid
), speeds AS (
  SELECT zone_id, limit_mph, time1, time2, vid, xway, dir,
         CASE WHEN time2 > time1 THEN dist / CAST(time2 - time1 AS DOUBLE) * CAST(2.237 AS DOUBLE)
              WHEN dist > 0 THEN CAST('Infinity' AS DOUBLE) END AS avg_spd
  FROM sessions WHERE NOT used_ramp
)
SELECT zone_id, time1, time2, vid, xway, dir, avg_spd FROM speeds WHERE avg_spd > limit_mph
