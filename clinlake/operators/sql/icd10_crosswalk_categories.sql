-- Readmission categories of current conditions through the SNOMED to ICD-10 crosswalk.
WITH cur AS (
  SELECT * FROM conditions QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
)
SELECT DISTINCT c.resource_id AS condition_id, c.patient_id, x.hrrp_category
FROM cur c JOIN icd10_crosswalk x ON trim(c.code) = x.snomed_code
WHERE c.code IS NOT NULL AND x.hrrp_category IS NOT NULL
