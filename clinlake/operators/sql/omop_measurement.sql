-- OMOP measurements: current observations with a numeric value.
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
