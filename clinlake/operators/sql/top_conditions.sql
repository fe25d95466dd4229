-- Top 20 condition codes by occurrences.
WITH cur AS (
  SELECT * FROM conditions QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
)
SELECT trim(code) AS code, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT patient_id) AS BIGINT) AS patients
FROM cur WHERE code IS NOT NULL GROUP BY 1 ORDER BY occurrences DESC, code LIMIT 20
