-- Accepted Condition resources flattened with the first coding.
WITH f AS (
  SELECT *, regexp_extract(request_url, '^([A-Za-z]+)/([^/\s]+)$', 1) AS ut,
         regexp_extract(request_url, '^([A-Za-z]+)/([^/\s]+)$', 2) AS uid,
         trim(raw_json, ' ' || chr(9) || chr(10) || chr(13)) AS body
  FROM fhir_resources
), v AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS doc FROM f
), ok AS (
  SELECT * FROM v
  WHERE ut IN ('Patient', 'Encounter', 'Condition', 'Procedure', 'MedicationRequest', 'Observation', 'DiagnosticReport', 'Immunization')
    AND (method = 'DELETE'
         OR (method = 'PUT' AND doc IS NOT NULL AND json_type(doc) = 'OBJECT'
             AND doc->>'$.resourceType' = ut AND lower(doc->>'$.resourceType') = lower(trim(resource_type))
             AND doc->>'$.id' = uid
             AND CASE json_type(doc, '$.meta.versionId')
                   WHEN 'VARCHAR' THEN regexp_full_match(doc->>'$.meta.versionId', '[0-9]+')
                   WHEN 'UBIGINT' THEN true
                   WHEN 'BIGINT' THEN CAST(doc->>'$.meta.versionId' AS BIGINT) >= 0
                   ELSE false END))
)
SELECT record_id, uid AS resource_id, CAST(doc->>'$.meta.versionId' AS BIGINT) AS version_id, CASE WHEN starts_with(doc->>'$.subject.reference', 'Patient/') THEN substr(doc->>'$.subject.reference', 9) END AS patient_id,
       doc->>'$.code.coding[0].system' AS code_system, doc->>'$.code.coding[0].code' AS code,
       TRY_CAST(doc->>'$.onsetDateTime' AS TIMESTAMPTZ) AS onset,
       TRY_CAST(doc->>'$.abatementDateTime' AS TIMESTAMPTZ) AS abatement,
       doc->>'$.clinicalStatus.coding[0].code' AS clinical_status, body AS raw_json
FROM ok WHERE method = 'PUT' AND ut = 'Condition'
