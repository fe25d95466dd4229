-- Per current patient: age at 2025 and counts of distinct conditions, medications and visits.
WITH pat AS (
  SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), cond AS (
  SELECT * FROM conditions QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), meds AS (
  SELECT * FROM medication_requests QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), enc AS (
  SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), c AS (SELECT patient_id, count(DISTINCT trim(code)) AS n FROM cond WHERE code IS NOT NULL GROUP BY 1),
m AS (SELECT patient_id, count(DISTINCT trim(medication_code)) AS n FROM meds WHERE medication_code IS NOT NULL GROUP BY 1),
v AS (SELECT patient_id, count(*) AS n FROM enc GROUP BY 1)
SELECT p.resource_id AS patient_id, CAST(2025 - TRY_CAST(substr(p.birth_date_text, 1, 4) AS BIGINT) AS BIGINT) AS age,
       CAST(coalesce(c.n, 0) AS BIGINT) AS total_conditions, CAST(coalesce(m.n, 0) AS BIGINT) AS total_medications,
       CAST(coalesce(v.n, 0) AS BIGINT) AS total_visits
FROM pat p LEFT JOIN c ON c.patient_id = p.resource_id LEFT JOIN m ON m.patient_id = p.resource_id
LEFT JOIN v ON v.patient_id = p.resource_id
