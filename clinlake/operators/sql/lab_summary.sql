-- Per (code, unit) as stored: count, mean and sample deviation at 2 dp, top 20 by count.
WITH cur AS (
  SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), a AS (
  SELECT code, unit, count(*) AS n, avg(value) AS m, stddev_samp(value) AS sd FROM cur WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT code, unit, CAST(n AS BIGINT) AS value_count,
       sign(m) * floor(abs(m) * 100 + 0.5) / 100 AS mean_value,
       sign(sd) * floor(abs(sd) * 100 + 0.5) / 100 AS stddev_value
FROM a ORDER BY n DESC, code ASC NULLS LAST, unit ASC NULLS LAST LIMIT 20
