-- Implausible records per OMOP event table: unknown persons and impossible or unobserved dates.
WITH ev AS (
  SELECT 'omop_visit_occurrence' AS table_name, true AS ends, patient_id, CAST(period_start AT TIME ZONE 'UTC' AS DATE) AS s, CAST(period_end AT TIME ZONE 'UTC' AS DATE) AS t
  FROM (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) WHERE true
  UNION ALL SELECT 'omop_condition_occurrence' AS table_name, true AS ends, patient_id, CAST(onset AT TIME ZONE 'UTC' AS DATE) AS s, CAST(abatement AT TIME ZONE 'UTC' AS DATE) AS t
  FROM (SELECT * FROM conditions QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) WHERE true
  UNION ALL SELECT 'omop_procedure_occurrence' AS table_name, false AS ends, patient_id, performed_date AS s, NULL AS t
  FROM (SELECT * FROM procedure_records QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) WHERE true
  UNION ALL SELECT 'omop_drug_exposure' AS table_name, true AS ends, patient_id, authored_on AS s, authored_on + CAST(coalesce(days_supply, 0) AS INTEGER) AS t
  FROM (SELECT * FROM medication_requests QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) WHERE true
  UNION ALL SELECT 'omop_measurement' AS table_name, false AS ends, patient_id, effective_date AS s, NULL AS t
  FROM (SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) WHERE value IS NOT NULL
  UNION ALL SELECT 'omop_observation' AS table_name, false AS ends, patient_id, effective_date AS s, NULL AS t
  FROM (SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) WHERE value IS NULL
), person AS (
  SELECT resource_id AS patient_id, birth_date, CAST(deceased_at AT TIME ZONE 'UTC' AS DATE) AS died FROM (SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1)
), period AS (
  SELECT patient_id, CAST(min(period_start) AT TIME ZONE 'UTC' AS DATE) AS first, CAST(max(period_end) AT TIME ZONE 'UTC' AS DATE) AS last FROM (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) GROUP BY 1
)
SELECT table_name, count(*) AS row_count, count(*) FILTER (WHERE p.patient_id IS NULL) AS unknown_person,
       CASE WHEN any_value(ends) THEN count(*) FILTER (WHERE t < s) END AS end_before_start,
       count(*) FILTER (WHERE s < birth_date) AS before_birth, count(*) FILTER (WHERE s > died) AS after_death,
       count(*) FILTER (WHERE s IS NOT NULL AND (o.patient_id IS NULL OR s < first OR s > last)) AS outside_observation
FROM ev LEFT JOIN person p USING (patient_id) LEFT JOIN period o USING (patient_id) GROUP BY table_name
