-- Each finished acute visit paired with every category the patient had by its start.
WITH cur AS (
  SELECT * FROM encounters
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), acute AS (
  SELECT resource_id AS encounter_id, patient_id, hospital_id, period_start, period_end
  FROM cur
  WHERE upper(trim(class_code)) IN ('IMP', 'EMER') AND period_start IS NOT NULL
), cond AS (
  SELECT * FROM conditions
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), codes(code, hrrp_category) AS (
  VALUES ('22298006', 'AMI'), ('401303003', 'AMI'), ('401314000', 'AMI'), ('399211009', 'AMI'),
         ('88805009', 'HF'), ('84114007', 'HF'), ('233604007', 'Pneumonia'), ('10509002', 'Pneumonia'),
         ('185086009', 'COPD'), ('13645005', 'COPD'), ('399261000', 'CABG'),
         ('239873007', 'THA_TKA'), ('239872002', 'THA_TKA')
), hc AS (
  SELECT c.patient_id, k.hrrp_category,
         CAST(CAST(c.onset AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC' AS onset_day
  FROM cond c JOIN codes k ON trim(c.code) = k.code
  WHERE c.onset IS NOT NULL
), pairs AS (
  SELECT DISTINCT a.encounter_id, a.patient_id, a.hospital_id, h.hrrp_category, a.period_start, a.period_end
  FROM acute a JOIN hc h ON a.patient_id = h.patient_id AND h.onset_day <= a.period_start
  WHERE a.period_end IS NOT NULL
)
SELECT encounter_id, patient_id, hospital_id, hrrp_category, period_start, period_end,
       CAST(trunc((epoch_us(period_end) - epoch_us(period_start)) / 3600000000.0) AS BIGINT) AS los_hours
FROM pairs
