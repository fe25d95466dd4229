-- Row counts of the nine OMOP tables written by the build.
SELECT 'omop_person' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH cur AS (
  SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
)
SELECT ('0x' || substr(md5(resource_id), 1, 15))::UBIGINT::BIGINT AS person_id,
       CAST(CASE lower(trim(gender)) WHEN 'male' THEN 8507 WHEN 'female' THEN 8532 ELSE 0 END AS BIGINT) AS gender_concept_id,
       TRY_CAST(split_part(birth_date_text, '-', 1) AS BIGINT) AS year_of_birth,
       TRY_CAST(NULLIF(split_part(birth_date_text, '-', 2), '') AS BIGINT) AS month_of_birth,
       TRY_CAST(NULLIF(split_part(birth_date_text, '-', 3), '') AS BIGINT) AS day_of_birth,
       CAST(birth_date AS TIMESTAMP) AT TIME ZONE 'UTC' AS birth_datetime,
       CAST(0 AS BIGINT) AS race_concept_id, CAST(0 AS BIGINT) AS ethnicity_concept_id,
       resource_id AS person_source_value, gender AS gender_source_value
FROM cur
)
UNION ALL
SELECT 'omop_observation_period' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH cur AS (
  SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
)
SELECT ('0x' || substr(md5(patient_id), 1, 15))::UBIGINT::BIGINT AS observation_period_id,
       ('0x' || substr(md5(patient_id), 1, 15))::UBIGINT::BIGINT AS person_id,
       CAST(min(period_start) AT TIME ZONE 'UTC' AS DATE) AS observation_period_start_date,
       CAST(max(period_end) AT TIME ZONE 'UTC' AS DATE) AS observation_period_end_date,
       CAST(44814724 AS BIGINT) AS period_type_concept_id
FROM cur GROUP BY patient_id
)
UNION ALL
SELECT 'omop_visit_occurrence' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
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
)
UNION ALL
SELECT 'omop_condition_occurrence' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH cur AS (
  SELECT * FROM conditions QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), v AS (SELECT source_code, concept_id FROM concept_lookup WHERE vocabulary = 'SNOMED')
SELECT ('0x' || substr(md5(c.resource_id), 1, 15))::UBIGINT::BIGINT AS condition_occurrence_id,
       ('0x' || substr(md5(c.patient_id), 1, 15))::UBIGINT::BIGINT AS person_id,
       CAST(coalesce(v.concept_id, 0) AS BIGINT) AS condition_concept_id,
       CAST(c.onset AT TIME ZONE 'UTC' AS DATE) AS condition_start_date,
       CAST(c.abatement AT TIME ZONE 'UTC' AS DATE) AS condition_end_date,
       CAST(32020 AS BIGINT) AS condition_type_concept_id,
       c.code AS condition_source_value,
       CAST(coalesce(v.concept_id, 0) AS BIGINT) AS condition_source_concept_id
FROM cur c LEFT JOIN v ON trim(c.code) = v.source_code
)
UNION ALL
SELECT 'omop_procedure_occurrence' AS table_name, CAST(count(DISTINCT resource_id) AS BIGINT) AS row_count
FROM procedure_records
UNION ALL
SELECT 'omop_drug_exposure' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH cur AS (
  SELECT * FROM medication_requests QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), v AS (SELECT source_code, concept_id FROM concept_lookup WHERE vocabulary = 'RxNorm')
SELECT ('0x' || substr(md5(c.resource_id), 1, 15))::UBIGINT::BIGINT AS drug_exposure_id,
       ('0x' || substr(md5(c.patient_id), 1, 15))::UBIGINT::BIGINT AS person_id,
       CAST(coalesce(v.concept_id, 0) AS BIGINT) AS drug_concept_id,
       c.authored_on AS drug_exposure_start_date,
       CAST(c.authored_on + coalesce(c.days_supply, 0) AS DATE) AS drug_exposure_end_date,
       CAST(38000177 AS BIGINT) AS drug_type_concept_id,
       c.medication_code AS drug_source_value
FROM cur c LEFT JOIN v ON trim(c.medication_code) = v.source_code
)
UNION ALL
SELECT 'omop_measurement' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH cur AS (
  SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), v AS (SELECT source_code, concept_id FROM concept_lookup WHERE vocabulary = 'LOINC')
SELECT ('0x' || substr(md5(c.resource_id), 1, 15))::UBIGINT::BIGINT AS measurement_id,
       ('0x' || substr(md5(c.patient_id), 1, 15))::UBIGINT::BIGINT AS person_id,
       CAST(coalesce(v.concept_id, 0) AS BIGINT) AS measurement_concept_id,
       c.effective_date AS measurement_date, c.value AS value_as_number,
       c.unit AS unit_source_value, c.code AS measurement_source_value
FROM cur c LEFT JOIN v ON trim(c.code) = v.source_code
WHERE c.value IS NOT NULL
)
UNION ALL
SELECT 'omop_observation' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
  SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
) WHERE value IS NULL
UNION ALL
SELECT 'omop_death' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH cur AS (
  SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
)
SELECT ('0x' || substr(md5(resource_id), 1, 15))::UBIGINT::BIGINT AS person_id,
       CAST(deceased_at AT TIME ZONE 'UTC' AS DATE) AS death_date, deceased_at AS death_datetime,
       CAST(32510 AS BIGINT) AS death_type_concept_id, CAST(NULL AS VARCHAR) AS cause_source_value
FROM cur WHERE deceased_at IS NOT NULL
)
