-- OMOP visits from current encounters.
WITH cur AS (
  SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
)
SELECT ('0x' || substr(md5(resource_id), 1, 15))::UBIGINT::BIGINT AS visit_occurrence_id,
       ('0x' || substr(md5(patient_id), 1, 15))::UBIGINT::BIGINT AS person_id,
       CAST(CASE upper(trim(class_code)) WHEN 'IMP' THEN 9201 WHEN 'AMB' THEN 9202 WHEN 'EMER' THEN 9203 ELSE 0 END AS BIGINT) AS visit_concept_id,
       CAST(period_start AT TIME ZONE 'UTC' AS DATE) AS visit_start_date,
       period_start AS visit_start_datetime,
       CAST(period_end AT TIME ZONE 'UTC' AS DATE) AS visit_end_date,
       period_end AS visit_end_datetime,
       CAST(44818518 AS BIGINT) AS visit_type_concept_id,
       class_code AS visit_source_value
FROM cur
