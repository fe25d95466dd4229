-- OMOP drug exposures: end date = start + days supplied (start when unknown).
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
