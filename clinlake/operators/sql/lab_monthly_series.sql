-- Monthly mean of the ten most frequent lab codes (numeric, dated, coded current rows).
WITH cur AS (
  SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), v AS (
  SELECT trim(code) AS code, value, effective_date FROM cur
  WHERE value IS NOT NULL AND code IS NOT NULL AND effective_date IS NOT NULL
), top AS (SELECT code FROM v GROUP BY code ORDER BY count(*) DESC, code LIMIT 10)
SELECT code, CAST(date_trunc('month', effective_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS value_count,
       avg(value) AS mean_value
FROM v WHERE code IN (SELECT code FROM top) GROUP BY 1, 2
