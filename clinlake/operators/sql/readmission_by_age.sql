-- The simple inpatient readmission measure by age band at the visit.
WITH cur AS (
  SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), pat AS (
  SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), s AS (
  SELECT *, lead(CAST(period_start AT TIME ZONE 'UTC' AS DATE)) OVER (PARTITION BY patient_id ORDER BY period_start, resource_id) AS nxt
  FROM cur WHERE upper(trim(class_code)) = 'IMP' AND period_start IS NOT NULL
), f AS (
  SELECT coalesce(date_diff('day', CAST(s.period_end AT TIME ZONE 'UTC' AS DATE), s.nxt) <= 30, false) AS r,
         year(CAST(s.period_start AT TIME ZONE 'UTC' AS DATE)) - TRY_CAST(substr(p.birth_date_text, 1, 4) AS BIGINT) AS age
  FROM s JOIN pat p ON s.patient_id = p.resource_id
)
SELECT CASE WHEN age < 50 THEN '<50' WHEN age < 65 THEN '50-64' WHEN age < 80 THEN '65-79' ELSE '80+' END AS age_group,
       CAST(count(*) AS BIGINT) AS discharges,
       sign(100.0 * count(*) FILTER (WHERE r) / count(*)) * floor(abs(100.0 * count(*) FILTER (WHERE r) / count(*)) * 10 + 0.5) / 10 AS readmit_rate_pct
FROM f GROUP BY 1
