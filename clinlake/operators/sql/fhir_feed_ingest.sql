-- Accepted feed records: strict single JSON object whose type and id agree with the request, or a DELETE of a known type.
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
SELECT record_id, ut AS resource_type, uid AS resource_id, method,
       CASE WHEN method = 'PUT' THEN CAST(doc->>'$.meta.versionId' AS BIGINT) END AS version_id,
       CASE WHEN method = 'PUT' THEN TRY_CAST(doc->>'$.meta.lastUpdated' AS TIMESTAMPTZ) END AS last_updated,
       received_at
FROM ok
