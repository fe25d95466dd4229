-- First and last result of every lab within each finished inpatient stay.
WITH stays AS (
  SELECT resource_id AS encounter_id, patient_id, CAST(period_start AT TIME ZONE 'UTC' AS DATE) AS s, CAST(period_end AT TIME ZONE 'UTC' AS DATE) AS e
  FROM (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) WHERE upper(trim(class_code)) = 'IMP'
), results AS (
  SELECT patient_id, trim(code) AS code, value, lower(trim(unit)) AS unit, effective_date AS day, resource_id
  FROM (SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) WHERE value IS NOT NULL AND code IS NOT NULL AND effective_date IS NOT NULL
), r AS (
  SELECT *, count(*) OVER (PARTITION BY encounter_id, code) AS results,
         row_number() OVER (PARTITION BY encounter_id, code ORDER BY day, resource_id) AS i,
         row_number() OVER (PARTITION BY encounter_id, code ORDER BY day DESC, resource_id DESC) AS j
  FROM stays JOIN results USING (patient_id) WHERE day BETWEEN s AND e
)
SELECT a.encounter_id, a.code, a.results, a.value AS first_value, z.value AS last_value, z.day AS last_date, z.unit,
       CASE WHEN a.unit IS NOT DISTINCT FROM z.unit THEN z.value - a.value END AS change
FROM r a JOIN r z USING (encounter_id, code) WHERE a.i = 1 AND z.j = 1
