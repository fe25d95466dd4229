-- Counts over the OMOP tables by concept, month, gender and age, each analysis on its own.
WITH people AS (
  SELECT resource_id AS patient_id, CASE lower(trim(gender)) WHEN 'male' THEN 8507 WHEN 'female' THEN 8532 ELSE 0 END AS gender,
         TRY_CAST(split_part(birth_date_text, '-', 1) AS BIGINT) AS born, CAST(deceased_at AT TIME ZONE 'UTC' AS DATE) AS died
  FROM (SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1)
), seen AS (
  SELECT patient_id, CAST(min(period_start) AT TIME ZONE 'UTC' AS DATE) AS first, CAST(max(period_end) AT TIME ZONE 'UTC' AS DATE) AS last
  FROM (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) GROUP BY patient_id
), months AS (
  SELECT patient_id, unnest(range(date_trunc('month', first), last + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS month FROM seen WHERE first <= last
), e AS (
  SELECT 200 AS base, CASE upper(trim(class_code)) WHEN 'IMP' THEN 9201 WHEN 'AMB' THEN 9202 WHEN 'EMER' THEN 9203 ELSE 0 END AS concept, patient_id, CAST(period_start AT TIME ZONE 'UTC' AS DATE) AS day
  FROM (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) t
  UNION ALL
  SELECT 400 AS base, coalesce(concept_id, 0) AS concept, patient_id, CAST(onset AT TIME ZONE 'UTC' AS DATE) AS day
  FROM (SELECT * FROM conditions QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) t LEFT JOIN concept_lookup l ON l.vocabulary = 'SNOMED' AND l.source_code = trim(t.code)
  UNION ALL
  SELECT 600 AS base, coalesce(concept_id, 0) AS concept, patient_id, performed_date AS day
  FROM (SELECT * FROM procedure_records QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) t LEFT JOIN concept_lookup l ON l.vocabulary = 'SNOMED' AND l.source_code = trim(t.code)
  UNION ALL
  SELECT 700 AS base, coalesce(concept_id, 0) AS concept, patient_id, authored_on AS day
  FROM (SELECT * FROM medication_requests QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) t LEFT JOIN concept_lookup l ON l.vocabulary = 'RxNorm' AND l.source_code = trim(t.medication_code)
  UNION ALL
  SELECT 800 AS base, coalesce(concept_id, 0) AS concept, patient_id, effective_date AS day
  FROM (SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) t LEFT JOIN concept_lookup l ON l.vocabulary = 'LOINC' AND l.source_code = trim(t.code) WHERE value IS NULL
  UNION ALL
  SELECT 1800 AS base, coalesce(concept_id, 0) AS concept, patient_id, effective_date AS day
  FROM (SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) t LEFT JOIN concept_lookup l ON l.vocabulary = 'LOINC' AND l.source_code = trim(t.code) WHERE value IS NOT NULL
), r AS (
  SELECT 1 AS analysis_id, NULL AS a, NULL AS b, NULL AS c, NULL AS d, count(*) AS n FROM people
  UNION ALL SELECT 2, gender, NULL, NULL, NULL, count(*) FROM people GROUP BY ALL
  UNION ALL SELECT 3, born, NULL, NULL, NULL, count(*) FROM people WHERE born IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 117, CAST(strftime(month, '%Y%m') AS BIGINT), NULL, NULL, NULL, count(DISTINCT patient_id) FROM months GROUP BY ALL
  UNION ALL SELECT 502, CAST(strftime(died, '%Y%m') AS BIGINT), NULL, NULL, NULL, count(*) FROM people WHERE died IS NOT NULL GROUP BY ALL
  UNION ALL SELECT base, concept, NULL, NULL, NULL, count(DISTINCT patient_id) FROM e GROUP BY ALL
  UNION ALL SELECT base + 1, concept, NULL, NULL, NULL, count(*) FROM e GROUP BY ALL
  UNION ALL SELECT base + 2, concept, CAST(strftime(day, '%Y%m') AS BIGINT), NULL, NULL, count(DISTINCT patient_id) FROM e WHERE day IS NOT NULL GROUP BY ALL
  UNION ALL SELECT base + 4, concept, year(day), gender, CAST(floor((year(day) - born) / 10) AS BIGINT), count(DISTINCT patient_id)
            FROM e JOIN people USING (patient_id) WHERE day IS NOT NULL AND born IS NOT NULL GROUP BY ALL
)
SELECT CAST(analysis_id AS INTEGER) AS analysis_id, CAST(a AS VARCHAR) AS stratum_1, CAST(b AS VARCHAR) AS stratum_2, CAST(c AS VARCHAR) AS stratum_3,
       CAST(d AS VARCHAR) AS stratum_4, n AS count_value
FROM r WHERE n > 0
