-- One OMOP death row per patient whose current row records a death.
WITH cur AS (
  SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
)
SELECT ('0x' || substr(md5(resource_id), 1, 15))::UBIGINT::BIGINT AS person_id,
       CAST(deceased_at AT TIME ZONE 'UTC' AS DATE) AS death_date, deceased_at AS death_datetime,
       CAST(32510 AS BIGINT) AS death_type_concept_id, CAST(NULL AS VARCHAR) AS cause_source_value
FROM cur WHERE deceased_at IS NOT NULL
