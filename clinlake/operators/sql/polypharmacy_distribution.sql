-- Histogram of distinct medication codes per patient.
WITH cur AS (
  SELECT * FROM medication_requests QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), p AS (
  SELECT patient_id, count(DISTINCT trim(medication_code)) AS n FROM cur WHERE medication_code IS NOT NULL GROUP BY 1
)
SELECT CAST(n AS BIGINT) AS num_medications, CAST(count(*) AS BIGINT) AS patients FROM p GROUP BY 1
