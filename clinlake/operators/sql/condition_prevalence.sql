-- Top 20 condition codes by distinct patients, with percent of all persons.
WITH cur AS (
  SELECT * FROM conditions QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), pop AS (SELECT count(DISTINCT resource_id) AS n FROM patients),
agg AS (
  SELECT trim(code) AS code, count(*) AS occurrences, count(DISTINCT patient_id) AS patients
  FROM cur WHERE code IS NOT NULL GROUP BY 1
)
SELECT code, CAST(occurrences AS BIGINT) AS occurrences, CAST(patients AS BIGINT) AS patients,
       sign(100.0 * patients / pop.n) * floor(abs(100.0 * patients / pop.n) * 10 + 0.5) / 10 AS pct_of_population
FROM agg, pop ORDER BY patients DESC, occurrences DESC, code LIMIT 20
