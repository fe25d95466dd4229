-- The program penalty at multiplier 1.0 and revenue 85 million.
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
), grid AS (
  SELECT 1.0::DOUBLE AS m, 85000000.0::DOUBLE AS v
), sc AS (
  SELECT g.m, g.v, o.n_all, o.rate, CAST(floor(o.n_all * (g.v / 85000000.0)) AS BIGINT) AS t FROM grid g, ov o
), terms AS (
  SELECT sc.*, bc.hrrp_category, bc.e, bc.cost, bc.ord,
         least(CASE WHEN bc.r IS NULL OR bc.r = 0 THEN bc.e ELSE bc.r END * sc.m, 0.5) AS h,
         greatest(1, CAST(floor(sc.t * CASE WHEN sc.n_all > 0 THEN CAST(bc.n AS DOUBLE) / sc.n_all ELSE 0.05 END) AS BIGINT)) AS d
  FROM sc, bc
), t2 AS (
  SELECT *, h / e AS err, greatest(0.0, d * h - d * e) AS x FROM terms
), agg AS (
  SELECT m, v, n_all, rate, t, 0.0 + max(CASE WHEN hrrp_category = 'AMI' THEN x * cost END) + max(CASE WHEN hrrp_category = 'HF' THEN x * cost END) + max(CASE WHEN hrrp_category = 'Pneumonia' THEN x * cost END) + max(CASE WHEN hrrp_category = 'COPD' THEN x * cost END) + max(CASE WHEN hrrp_category = 'CABG' THEN x * cost END) + max(CASE WHEN hrrp_category = 'THA_TKA' THEN x * cost END) AS tc, (sign(sum((sign(x) * floor(abs(x) * 10.0 + 0.5) / 10.0))) * floor(abs(sum((sign(x) * floor(abs(x) * 10.0 + 0.5) / 10.0))) * 10.0 + 0.5) / 10.0) AS tex,
         round(sum((sign(err) * floor(abs(err) * 10000.0 + 0.5) / 10000.0) * 10000.0)) AS eu,
         max(CASE WHEN hrrp_category = 'AMI' THEN (sign(err) * floor(abs(err) * 10000.0 + 0.5) / 10000.0) END) AS err_ami,
         max(CASE WHEN hrrp_category = 'HF' THEN (sign(err) * floor(abs(err) * 10000.0 + 0.5) / 10000.0) END) AS err_hf,
         max(CASE WHEN hrrp_category = 'Pneumonia' THEN (sign(err) * floor(abs(err) * 10000.0 + 0.5) / 10000.0) END) AS err_pneumonia,
         max(CASE WHEN hrrp_category = 'COPD' THEN (sign(err) * floor(abs(err) * 10000.0 + 0.5) / 10000.0) END) AS err_copd,
         max(CASE WHEN hrrp_category = 'CABG' THEN (sign(err) * floor(abs(err) * 10000.0 + 0.5) / 10000.0) END) AS err_cabg,
         max(CASE WHEN hrrp_category = 'THA_TKA' THEN (sign(err) * floor(abs(err) * 10000.0 + 0.5) / 10000.0) END) AS err_tha_tka
  FROM t2 GROUP BY m, v, n_all, rate, t
), p AS (
  SELECT *, CASE WHEN v > 0 THEN least(tc / v, 0.03) ELSE 0.0 END AS p FROM agg
), s AS (
  SELECT *, (sign(p * v) * floor(abs(p * v) * 100.0 + 0.5) / 100.0) AS amount FROM p
)
SELECT (sign(m) * floor(abs(m) * 1000.0 + 0.5) / 1000.0) AS rate_multiplier, v AS base_drg_revenue, (sign(rate * m * 100.0) * floor(abs(rate * m * 100.0) * 100.0 + 0.5) / 100.0) AS readmission_rate_pct,
       t AS total_discharges, (sign(p * 100.0) * floor(abs(p * 100.0) * 10000.0 + 0.5) / 10000.0) AS penalty_pct, amount AS penalty_amount,
       amount AS savings_if_at_national_avg, (sign(amount / greatest(1.0, tex)) * floor(abs(amount / greatest(1.0, tex)) * 100.0 + 0.5) / 100.0) AS savings_per_prevented_readmission,
       tex AS total_excess_readmissions, sign(eu) * floor(abs(eu) / 6.0 + 0.5) / 10000.0 AS weighted_err
FROM s
