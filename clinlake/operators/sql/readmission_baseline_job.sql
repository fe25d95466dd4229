-- Per hospital with an all-cause index admission: 'ALL' and six category rows.
WITH a AS (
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
), c AS (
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
), u AS (
  SELECT hospital_id, 'ALL' AS category, patient_id, readmitted_30d, los_hours FROM a
  UNION ALL SELECT hospital_id, hrrp_category, patient_id, readmitted_30d, los_hours FROM c
), g AS (SELECT DISTINCT hospital_id FROM a),
cats(category) AS (VALUES ('ALL'), ('AMI'), ('HF'), ('Pneumonia'), ('COPD'), ('CABG'), ('THA_TKA')),
agg AS (
  SELECT hospital_id, category, count(*) AS n, count(DISTINCT patient_id) AS p, sum(readmitted_30d) AS r,
         avg(los_hours) AS l
  FROM u GROUP BY 1, 2
)
SELECT g.hospital_id, k.category, CAST(coalesce(agg.n, 0) AS BIGINT) AS index_admissions,
       CAST(coalesce(agg.p, 0) AS BIGINT) AS patients, CAST(coalesce(agg.r, 0) AS BIGINT) AS readmitted,
       (sign(CAST(agg.r AS DOUBLE) / agg.n) * floor(abs(CAST(agg.r AS DOUBLE) / agg.n) * 10000.0 + 0.5) / 10000.0) AS readmission_rate, (sign(agg.l) * floor(abs(agg.l) * 10.0 + 0.5) / 10.0) AS avg_los_hours
FROM g CROSS JOIN cats k
LEFT JOIN agg ON agg.hospital_id IS NOT DISTINCT FROM g.hospital_id AND agg.category = k.category
