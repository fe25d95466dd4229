-- OMOP persons: current patient rows with coded gender and the birth date parts sent.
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
