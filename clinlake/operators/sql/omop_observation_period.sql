-- One observation period per patient of the current encounters.
WITH cur AS (
  SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
)
SELECT ('0x' || substr(md5(patient_id), 1, 15))::UBIGINT::BIGINT AS observation_period_id,
       ('0x' || substr(md5(patient_id), 1, 15))::UBIGINT::BIGINT AS person_id,
       CAST(min(period_start) AT TIME ZONE 'UTC' AS DATE) AS observation_period_start_date,
       CAST(max(period_end) AT TIME ZONE 'UTC' AS DATE) AS observation_period_end_date,
       CAST(44814724 AS BIGINT) AS period_type_concept_id
FROM cur GROUP BY patient_id
