-- Codes of current rows without a vocabulary concept, per domain, with the rows and patients affected.
WITH rows_ AS (
  SELECT 'condition' AS domain, 'SNOMED' AS vocabulary, resource_id, version_id, patient_id, code, display FROM conditions
  UNION ALL SELECT 'procedure', 'SNOMED', resource_id, version_id, patient_id, code, display FROM procedure_records
  UNION ALL SELECT 'drug', 'RxNorm', resource_id, version_id, patient_id, medication_code, medication_display FROM medication_requests
  UNION ALL SELECT 'observation', 'LOINC', resource_id, version_id, patient_id, code, display FROM observations
), cur AS (
  SELECT * FROM rows_ QUALIFY row_number() OVER (PARTITION BY domain, resource_id ORDER BY version_id DESC) = 1
)
SELECT domain, trim(code) AS code, min(display) AS display, count(*) AS row_count, count(DISTINCT patient_id) AS patients
FROM cur c
WHERE code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM concept_lookup l WHERE l.vocabulary = c.vocabulary AND l.source_code = trim(c.code))
GROUP BY domain, trim(code)
