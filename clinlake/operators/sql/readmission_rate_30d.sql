-- Inpatient stays whose next inpatient admission starts within 30 calendar days of discharge.
WITH cur AS (
  SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), s AS (
  SELECT *, lead(CAST(period_start AT TIME ZONE 'UTC' AS DATE)) OVER (PARTITION BY patient_id ORDER BY period_start, resource_id) AS nxt
  FROM cur WHERE upper(trim(class_code)) = 'IMP' AND period_start IS NOT NULL
), f AS (
  SELECT coalesce(date_diff('day', CAST(period_end AT TIME ZONE 'UTC' AS DATE), nxt) <= 30, false) AS r FROM s
)
SELECT CAST(count(*) AS BIGINT) AS total_discharges, CAST(count(*) FILTER (WHERE r) AS BIGINT) AS readmissions_30d,
       sign(100.0 * count(*) FILTER (WHERE r) / count(*)) * floor(abs(100.0 * count(*) FILTER (WHERE r) / count(*)) * 10 + 0.5) / 10 AS readmission_rate_pct
FROM f
