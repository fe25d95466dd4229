-- Stays whose stand-in risk exceeds 0.7, with their discharge features.
WITH f AS (
WITH enc AS (
  SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), cond AS (
  SELECT * FROM conditions QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), pat AS (
  SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), stays AS (
  SELECT * FROM enc WHERE upper(trim(class_code)) = 'IMP' AND period_start IS NOT NULL AND period_end IS NOT NULL
), acute AS (
  SELECT * FROM enc WHERE upper(trim(class_code)) IN ('IMP', 'EMER') AND period_start IS NOT NULL
)
SELECT s.resource_id AS encounter_id, s.patient_id,
       CAST(year(CAST(s.period_start AT TIME ZONE 'UTC' AS DATE)) - TRY_CAST(substr(p.birth_date_text, 1, 4) AS BIGINT) AS BIGINT) AS age,
       lower(trim(p.gender)) AS gender,
       CAST(date_diff('day', CAST(s.period_start AT TIME ZONE 'UTC' AS DATE), CAST(s.period_end AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS length_of_stay,
       CAST((SELECT count(DISTINCT trim(c.code)) FROM cond c
             WHERE c.patient_id = s.patient_id AND c.code IS NOT NULL AND c.onset <= s.period_end) AS BIGINT) AS total_conditions,
       CAST((SELECT count(*) FROM enc e
             WHERE e.patient_id = s.patient_id AND e.resource_id <> s.resource_id
               AND e.period_start < s.period_start
               AND epoch_us(e.period_start) >= epoch_us(s.period_start) - 365 * 86400000000) AS BIGINT) AS prior_visits_1yr,
       CAST(EXISTS (SELECT 1 FROM acute a WHERE a.patient_id = s.patient_id AND a.resource_id <> s.resource_id
                      AND a.period_start >= s.period_end
                      AND epoch_us(a.period_start) <= epoch_us(s.period_end) + 30 * 86400000000) AS INTEGER) AS readmitted_30d
FROM stays s LEFT JOIN pat p ON p.resource_id = s.patient_id
)
, s AS (SELECT *, 1.0 / (1.0 + exp(-(-2.0 + 0.15 * prior_visits_1yr + 0.05 * length_of_stay))) AS readmission_risk FROM f)
SELECT encounter_id, patient_id, readmission_risk, length_of_stay, total_conditions, prior_visits_1yr
FROM s WHERE readmission_risk > 0.7 ORDER BY readmission_risk DESC, encounter_id
