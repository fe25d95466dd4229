-- OMOP condition occurrences with SNOMED concepts (0 when unmapped).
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
