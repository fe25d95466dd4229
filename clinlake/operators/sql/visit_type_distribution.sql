-- Per visit concept: label, visits, distinct patients, mean stay in calendar days.
WITH cur AS (
  SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), v AS (
  SELECT CAST(CASE upper(trim(class_code)) WHEN 'IMP' THEN 9201 WHEN 'AMB' THEN 9202 WHEN 'EMER' THEN 9203 ELSE 0 END AS BIGINT) AS visit_concept_id,
         patient_id,
         date_diff('day', CAST(period_start AT TIME ZONE 'UTC' AS DATE), CAST(period_end AT TIME ZONE 'UTC' AS DATE)) AS days
  FROM cur
)
SELECT visit_concept_id,
       CASE visit_concept_id WHEN 9201 THEN 'Inpatient' WHEN 9202 THEN 'Outpatient' WHEN 9203 THEN 'Emergency' ELSE 'Other' END AS visit_type,
       CAST(count(*) AS BIGINT) AS visit_count, CAST(count(DISTINCT patient_id) AS BIGINT) AS patient_count,
       sign(avg(days)) * floor(abs(avg(days)) * 10 + 0.5) / 10 AS avg_los_days
FROM v GROUP BY visit_concept_id
