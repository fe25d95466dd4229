-- Per drug and condition: patients whose condition first appears within a year after, or before, the first prescription.
WITH drug AS (
  SELECT patient_id, trim(medication_code) AS medication_code, min(authored_on) AS d
  FROM (SELECT * FROM medication_requests QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) WHERE medication_code IS NOT NULL AND authored_on IS NOT NULL GROUP BY 1, 2
), cond AS (
  SELECT patient_id, trim(code) AS condition_code, min(CAST(onset AT TIME ZONE 'UTC' AS DATE)) AS c
  FROM (SELECT * FROM conditions QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) WHERE code IS NOT NULL AND onset IS NOT NULL GROUP BY 1, 2
), n AS (
  SELECT medication_code, condition_code, count(*) FILTER (WHERE c - d BETWEEN 1 AND 365) AS condition_after,
         count(*) FILTER (WHERE d - c BETWEEN 1 AND 365) AS condition_before
  FROM drug JOIN cond USING (patient_id) GROUP BY 1, 2
)
SELECT *, CASE WHEN condition_before > 0 THEN condition_after / condition_before END AS sequence_ratio
FROM n WHERE condition_after + condition_before > 0
