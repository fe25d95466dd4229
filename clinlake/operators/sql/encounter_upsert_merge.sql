-- Current encounters merged with the feed's accepted Encounter changes: latest version, then latest time, then
-- largest record id wins; a DELETE received after the winner's time removes the encounter.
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
), flat AS (
  SELECT resource_id, version_id, patient_id, hospital_id, class_code, status, period_start, period_end,
         ingested_at AS t, CAST(NULL AS BIGINT) AS rid
  FROM encounters QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), puts AS (
  SELECT uid AS resource_id, CAST(doc->>'$.meta.versionId' AS BIGINT) AS version_id,
         CASE WHEN starts_with(doc->>'$.subject.reference', 'Patient/') THEN substr(doc->>'$.subject.reference', 9) END AS patient_id,
         CASE WHEN starts_with(doc->>'$.serviceProvider.reference', 'Organization/')
              THEN TRY_CAST(substr(doc->>'$.serviceProvider.reference', 14) AS BIGINT) END AS hospital_id,
         doc->>'$.class.code' AS class_code, doc->>'$.status' AS status,
         TRY_CAST(doc->>'$.period.start' AS TIMESTAMPTZ) AS period_start,
         TRY_CAST(doc->>'$.period.end' AS TIMESTAMPTZ) AS period_end, received_at AS t, record_id AS rid
  FROM ok WHERE method = 'PUT' AND ut = 'Encounter'
), win AS (
  SELECT * FROM (SELECT * FROM flat UNION ALL SELECT * FROM puts)
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC NULLS LAST, t DESC NULLS LAST,
                                                             rid DESC NULLS LAST) = 1
), del AS (
  SELECT uid AS resource_id, max(received_at) AS d FROM ok WHERE method = 'DELETE' AND ut = 'Encounter' GROUP BY 1
)
SELECT win.resource_id, version_id, patient_id, hospital_id, class_code, status, period_start, period_end
FROM win LEFT JOIN del ON del.resource_id = win.resource_id
WHERE del.d IS NULL OR del.d <= win.t
