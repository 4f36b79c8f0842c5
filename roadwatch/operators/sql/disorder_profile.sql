-- How far reports trail the event-time frontier on arrival, in six buckets.
WITH g AS (
  SELECT time, MAX(time) OVER (ORDER BY epoch_us(arrived) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
  FROM vehicle_reports
), d AS (
  SELECT GREATEST(COALESCE(frontier - time, 0), 0) AS disorder FROM g
), b AS (
  SELECT * FROM (VALUES ('0', 0, 0, 0), ('1-10', 1, 10, 1), ('11-60', 11, 60, 2), ('61-600', 61, 600, 3),
                        ('601-3600', 601, 3600, 4), ('>3600', 3601, 9223372036854775807, 5)) t(bucket, lo, hi, i)
)
SELECT bucket, COUNT(disorder) AS n_reports, MAX(disorder) AS max_disorder
FROM b LEFT JOIN d ON d.disorder BETWEEN b.lo AND b.hi GROUP BY bucket, i ORDER BY i
