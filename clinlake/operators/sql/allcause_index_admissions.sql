-- All-cause index admissions after the 90-day washout.
WITH f AS (
WITH cur AS (
  SELECT * FROM encounters
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), acute AS (
  SELECT resource_id AS encounter_id, patient_id, hospital_id, period_start, period_end
  FROM cur
  WHERE upper(trim(class_code)) IN ('IMP', 'EMER') AND period_start IS NOT NULL
), finished AS (
  SELECT *, lag(period_end) OVER (PARTITION BY patient_id ORDER BY period_start, encounter_id) AS prev_end
  FROM acute WHERE period_end IS NOT NULL
), idx AS (
  SELECT * FROM finished
  WHERE prev_end IS NULL OR epoch_us(period_start) - epoch_us(prev_end) >= 91 * 86400000000
)
SELECT i.encounter_id, i.patient_id, i.hospital_id, i.period_start, i.period_end,
       CAST(trunc((epoch_us(i.period_end) - epoch_us(i.period_start)) / 3600000000.0) AS BIGINT) AS los_hours,
       CAST(EXISTS (SELECT 1 FROM acute a
                    WHERE a.patient_id = i.patient_id AND a.encounter_id <> i.encounter_id
                      AND a.period_start >= i.period_end
                      AND epoch_us(a.period_start) <= epoch_us(i.period_end) + 30 * 86400000000) AS INTEGER)
         AS readmitted_30d
FROM idx i
)
SELECT encounter_id, patient_id, hospital_id, period_start, period_end, los_hours FROM f
