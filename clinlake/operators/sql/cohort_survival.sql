-- Kaplan-Meier survival of the cohorts, with each day's members at risk counted directly.
WITH members AS (WITH codes(code, cohort) AS (
  VALUES ('22298006', 1), ('401303003', 1), ('401314000', 1), ('399211009', 1), ('88805009', 2), ('84114007', 2), ('233604007', 3),
         ('10509002', 3), ('185086009', 4), ('13645005', 4), ('399261000', 5), ('239873007', 6), ('239872002', 6)
), entries AS (
  SELECT cohort, patient_id, min(CAST(onset AT TIME ZONE 'UTC' AS DATE)) AS entry
  FROM (SELECT * FROM conditions QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) c JOIN codes k ON trim(c.code) = k.code WHERE onset IS NOT NULL GROUP BY ALL
), seen AS (
  SELECT patient_id, CAST(min(period_start) AT TIME ZONE 'UTC' AS DATE) AS first, CAST(max(period_end) AT TIME ZONE 'UTC' AS DATE) AS last
  FROM (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) GROUP BY patient_id
), dead AS (
  SELECT resource_id AS patient_id, CAST(deceased_at AT TIME ZONE 'UTC' AS DATE) AS died FROM (SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1)
)
SELECT CAST(cohort AS BIGINT) AS cohort_definition_id, ('0x' || substr(md5(patient_id), 1, 15))::UBIGINT::BIGINT AS subject_id, entry AS cohort_start_date, coalesce(died, last) AS cohort_end_date
FROM entries JOIN seen USING (patient_id) LEFT JOIN dead USING (patient_id)
WHERE entry - first >= 365 AND entry <= coalesce(died, last)
), ends AS (
  SELECT cohort_definition_id, cohort_end_date - cohort_start_date AS day, d.resource_id IS NOT NULL AS died
  FROM members LEFT JOIN (SELECT resource_id FROM (SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) WHERE deceased_at IS NOT NULL) d
    ON subject_id = ('0x' || substr(md5(d.resource_id), 1, 15))::UBIGINT::BIGINT
), days AS (
  SELECT cohort_definition_id, CAST(day AS INTEGER) AS day, count_if(died) AS deaths, count_if(NOT died) AS left_alive FROM ends GROUP BY ALL
), risk AS (
  SELECT *, (SELECT count(*) FROM ends e WHERE e.cohort_definition_id = d.cohort_definition_id AND e.day >= d.day) AS at_risk FROM days d
)
SELECT cohort_definition_id, day, at_risk, CAST(deaths AS BIGINT) AS deaths, CAST(left_alive AS BIGINT) AS left_alive,
       product(1 - deaths / at_risk) OVER (PARTITION BY cohort_definition_id ORDER BY day) AS survival
FROM risk
