-- Values beyond two sample deviations of their code's mean (codes with over 100 values), top 50 by |z|.
WITH cur AS (
  SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), v AS (SELECT * FROM cur WHERE value IS NOT NULL AND code IS NOT NULL),
s AS (SELECT code, count(*) AS n, avg(value) AS m, stddev_samp(value) AS sd FROM v GROUP BY code HAVING count(*) > 100 AND stddev_samp(value) > 0)
SELECT v.resource_id AS observation_id, v.patient_id, v.code, v.value, v.unit,
       sign(s.m) * floor(abs(s.m) * 100 + 0.5) / 100 AS code_mean,
       sign(s.sd) * floor(abs(s.sd) * 100 + 0.5) / 100 AS code_sd,
       sign((v.value - s.m) / s.sd) * floor(abs((v.value - s.m) / s.sd) * 100 + 0.5) / 100 AS z_score
FROM v JOIN s USING (code)
WHERE abs(v.value - s.m) > 2 * s.sd
ORDER BY abs((v.value - s.m) / s.sd) DESC, v.resource_id LIMIT 50
