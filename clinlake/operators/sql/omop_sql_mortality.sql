-- Deaths within 30 days of a visit, by visit concept and year.
WITH v AS (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1), d AS (
  SELECT resource_id, CAST(deceased_at AT TIME ZONE 'UTC' AS DATE) AS died FROM (SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1)
), r AS (
  SELECT CAST(CASE upper(trim(class_code)) WHEN 'IMP' THEN 9201 WHEN 'AMB' THEN 9202 WHEN 'EMER' THEN 9203 ELSE 0 END AS BIGINT) AS visit_concept_id,
         CAST(period_start AT TIME ZONE 'UTC' AS DATE) AS start, patient_id, died FROM v LEFT JOIN d ON v.patient_id = d.resource_id
)
SELECT visit_concept_id, CAST(year(start) AS INTEGER) AS visit_year, count(*) AS visits, count(DISTINCT patient_id) AS persons,
       count(*) FILTER (died - start BETWEEN 0 AND 30) AS deaths_30d, 100.0::DOUBLE * count(*) FILTER (died - start BETWEEN 0 AND 30) / count(*) AS mortality_pct
FROM r GROUP BY ALL
