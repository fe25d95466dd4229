-- The exported baseline: all-cause totals and per-category visits, rates and national rates in percent.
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
), ov AS (
  SELECT count(*) AS n_all, (sign(CASE WHEN count(*) = 0 THEN NULL ELSE sum(readmitted_30d) / count(*) END) * floor(abs(CASE WHEN count(*) = 0 THEN NULL ELSE sum(readmitted_30d) / count(*) END) * 10000.0 + 0.5) / 10000.0) AS rate,
         count(DISTINCT patient_id) AS patients, (sign(avg(los_hours)) * floor(abs(avg(los_hours)) * 10.0 + 0.5) / 10.0) AS los
  FROM f
), cats(hrrp_category, e, cost, ord) AS (
  VALUES ('AMI', 0.155, 14800.0, 0), ('HF', 0.215, 13500.0, 1), ('Pneumonia', 0.160, 12200.0, 2),
         ('COPD', 0.195, 11800.0, 3), ('CABG', 0.125, 25000.0, 4), ('THA_TKA', 0.045, 16500.0, 5)
), bc AS (
  SELECT k.hrrp_category, CAST(k.e AS DOUBLE) AS e, CAST(k.cost AS DOUBLE) AS cost, k.ord,
         coalesce(a.n, 0) AS n, (sign(CAST(a.r AS DOUBLE) / a.n) * floor(abs(CAST(a.r AS DOUBLE) / a.n) * 10000.0 + 0.5) / 10000.0) AS r
  FROM cats k LEFT JOIN (SELECT hrrp_category, count(*) AS n, sum(readmitted_30d) AS r FROM c GROUP BY 1) a USING (hrrp_category)
)
SELECT 'ALL' AS category, CAST(n_all AS BIGINT) AS visits, CAST(patients AS BIGINT) AS patients,
       (sign(rate * 100.0) * floor(abs(rate * 100.0) * 10.0 + 0.5) / 10.0) AS rate_pct, CAST(NULL AS DOUBLE) AS national_rate_pct, (sign(los) * floor(abs(los) * 1.0 + 0.5) / 1.0) AS avg_los_hours
FROM ov
UNION ALL
SELECT hrrp_category, CAST(n AS BIGINT), CAST(NULL AS BIGINT),
       CASE WHEN r IS NULL OR r = 0 THEN NULL ELSE (sign(r * 100.0) * floor(abs(r * 100.0) * 10.0 + 0.5) / 10.0) END, (sign(e * 100.0) * floor(abs(e * 100.0) * 10.0 + 0.5) / 10.0), CAST(NULL AS DOUBLE)
FROM bc
