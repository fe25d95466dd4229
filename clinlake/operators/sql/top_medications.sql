-- Top 20 medication codes by prescriptions.
WITH cur AS (
  SELECT * FROM medication_requests QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
)
SELECT trim(medication_code) AS medication_code, CAST(count(*) AS BIGINT) AS prescriptions,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS patients
FROM cur WHERE medication_code IS NOT NULL GROUP BY 1 ORDER BY prescriptions DESC, medication_code LIMIT 20
