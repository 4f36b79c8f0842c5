-- Congested segment-minutes joined with all that touch them, directly or through others.
WITH RECURSIVE valid AS (
  SELECT *, CAST(FLOOR(time / 60.0) AS BIGINT) AS minute
  FROM vehicle_reports WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
), cells AS (
  SELECT xway, dir, seg, minute FROM valid WHERE xway BETWEEN 0 AND 9 AND dir IN (0, 1) AND seg BETWEEN 0 AND 99
  GROUP BY ALL HAVING AVG(spd) < 40 AND COUNT(DISTINCT vid) >= 3
), reached AS (
  SELECT xway, dir, seg, minute, minute AS m, seg AS s FROM cells
  UNION
  SELECT r.xway, r.dir, r.seg, r.minute, c.minute, c.seg
  FROM reached r JOIN cells c ON c.xway = r.xway AND c.dir = r.dir AND c.minute BETWEEN r.m - 1 AND r.m + 1 AND c.seg BETWEEN r.s - 1 AND r.s + 1
), jams AS (SELECT xway, dir, seg, minute, MIN((m, s)) AS start FROM reached GROUP BY ALL)
SELECT xway, dir, start[1] AS start_minute, start[2] AS start_seg, MAX(minute) AS end_minute, MIN(seg) AS min_seg, MAX(seg) AS max_seg,
       COUNT(DISTINCT (seg, minute)) AS n_cells, COUNT(DISTINCT vid) AS n_vehicles
FROM jams JOIN valid USING (xway, dir, seg, minute) GROUP BY ALL
