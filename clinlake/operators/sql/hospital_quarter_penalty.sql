-- Penalty per hospital and discharge quarter from measured readmissions, at the hospital's reported revenue.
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
), n AS (
  SELECT hospital_id, date_trunc('quarter', CAST(period_end AT TIME ZONE 'UTC' AS DATE)) AS q,
         count(*) AS index_admissions, sum(readmitted_30d) AS readmitted
  FROM a GROUP BY 1, 2
), cats(hrrp_category, e, cost) AS (
  VALUES ('AMI', 0.155, 14800.0), ('HF', 0.215, 13500.0), ('Pneumonia', 0.160, 12200.0),
         ('COPD', 0.195, 11800.0), ('CABG', 0.125, 25000.0), ('THA_TKA', 0.045, 16500.0)
), x AS (
  SELECT hospital_id, date_trunc('quarter', CAST(period_end AT TIME ZONE 'UTC' AS DATE)) AS q, hrrp_category,
         greatest(0.0, sum(readmitted_30d) - count(*) * any_value(CAST(e AS DOUBLE))) AS x, any_value(CAST(cost AS DOUBLE)) AS cost
  FROM c JOIN cats USING (hrrp_category) GROUP BY 1, 2, 3
), t AS (
  SELECT hospital_id, q, sum(x) AS x, sum(x * cost) AS cost FROM x GROUP BY 1, 2
), p AS (
  SELECT n.hospital_id, CAST(n.q AS DATE) AS discharge_quarter, h.base_drg_revenue / 4 AS quarter_revenue, index_admissions, readmitted,
         coalesce(t.x, 0.0) AS excess_readmissions, coalesce(t.cost, 0.0) AS excess_cost
  FROM n JOIN hospitals h USING (hospital_id) LEFT JOIN t ON t.hospital_id = n.hospital_id AND t.q = n.q
  WHERE h.base_drg_revenue IS NOT NULL
)
SELECT *, 100 * CASE WHEN quarter_revenue > 0 THEN least(excess_cost / quarter_revenue, 0.03) ELSE 0.0 END AS penalty_pct,
       CASE WHEN quarter_revenue > 0 THEN least(excess_cost / quarter_revenue, 0.03) ELSE 0.0 END * quarter_revenue AS penalty_amount
FROM p
