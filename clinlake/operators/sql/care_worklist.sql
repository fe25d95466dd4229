-- Per hospital, the 100 patients with the largest exposure: stand-in risk times the
-- readmission cost, summed over index admissions in categories whose ERR exceeds 1.
WITH flags AS (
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
), washed AS (
  SELECT *, lag(period_end) OVER (PARTITION BY patient_id, hrrp_category ORDER BY period_start, encounter_id) AS prev_end
  FROM pairs
)
SELECT i.encounter_id, i.patient_id, i.hospital_id, i.hrrp_category, i.period_start, i.period_end,
       CAST(trunc((epoch_us(i.period_end) - epoch_us(i.period_start)) / 3600000000.0) AS BIGINT) AS los_hours,
       CAST(EXISTS (SELECT 1 FROM acute a
                    WHERE a.patient_id = i.patient_id AND a.encounter_id <> i.encounter_id
                      AND a.period_start >= i.period_end
                      AND epoch_us(a.period_start) <= epoch_us(i.period_end) + 30 * 86400000000) AS INTEGER)
         AS readmitted_30d
FROM washed i
WHERE prev_end IS NULL OR epoch_us(period_start) - epoch_us(prev_end) >= 91 * 86400000000
)
, s AS (SELECT *, 1.0 / (1.0 + exp(-(-2.0 + 0.01 * los_hours))) AS risk FROM flags WHERE hospital_id IS NOT NULL)
, nat(hrrp_category, e, c) AS (
  VALUES ('AMI', 0.155, 14800.0), ('HF', 0.215, 13500.0), ('Pneumonia', 0.160, 12200.0),
         ('COPD', 0.195, 11800.0), ('CABG', 0.125, 25000.0), ('THA_TKA', 0.045, 16500.0)
), hot AS (
  SELECT s.hospital_id, s.hrrp_category FROM s JOIN nat USING (hrrp_category)
  GROUP BY 1, 2, nat.e HAVING sum(s.readmitted_30d) / count(*) / CAST(nat.e AS DOUBLE) > 1.0
), p AS (
  SELECT s.hospital_id, s.patient_id, sum(s.risk * CAST(nat.c AS DOUBLE)) AS exposure
  FROM s JOIN hot USING (hospital_id, hrrp_category) JOIN nat USING (hrrp_category)
  GROUP BY 1, 2 HAVING sum(s.risk * CAST(nat.c AS DOUBLE)) > 0
)
SELECT hospital_id, patient_id, exposure, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY hospital_id ORDER BY exposure DESC, patient_id) AS rank FROM p
) WHERE rank <= 100
