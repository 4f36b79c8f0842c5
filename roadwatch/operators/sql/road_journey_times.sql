-- Drives along whole roads, one segment a step.
WITH RECURSIVE moving AS (
  SELECT *, CAST(FLOOR(time / 3600.0) AS BIGINT) AS hour FROM vehicle_reports
  WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
    AND spd > 0 AND xway BETWEEN 0 AND 9 AND dir IN (0, 1) AND seg BETWEEN 0 AND 99
), hourly AS (SELECT xway, dir, seg, hour, AVG(spd) AS v FROM moving GROUP BY ALL),
segments AS (SELECT xway, dir, seg, AVG(spd) AS v FROM moving GROUP BY ALL),
roads AS (SELECT xway, dir, AVG(spd) AS v FROM moving GROUP BY ALL),
drive AS (
  SELECT xway, dir, d.range AS departure, d.range AS t, 0 AS step FROM roads, range(0, 86400, 900) d
  UNION ALL
  SELECT d.xway, d.dir, departure, t + CAST(CEIL(1609 * 2.237 / COALESCE(h.v, s.v, r.v)) AS BIGINT), step + 1
  FROM drive d JOIN roads r ON r.xway = d.xway AND r.dir = d.dir
  LEFT JOIN segments s ON s.xway = d.xway AND s.dir = d.dir AND s.seg = CASE d.dir WHEN 0 THEN step ELSE 99 - step END
  LEFT JOIN hourly h ON h.xway = d.xway AND h.dir = d.dir AND h.seg = CASE d.dir WHEN 0 THEN step ELSE 99 - step END AND h.hour = t // 3600
  WHERE step < 100
)
SELECT xway, dir, departure, t - departure AS journey_s FROM drive WHERE step = 100
