-- Per UTC start month: total, inpatient and emergency visits.
WITH cur AS (
  SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
)
SELECT strftime(CAST(period_start AT TIME ZONE 'UTC' AS DATE), '%Y-%m') AS month,
       CAST(count(*) AS BIGINT) AS total_visits,
       CAST(count(*) FILTER (WHERE upper(trim(class_code)) = 'IMP') AS BIGINT) AS inpatient_visits,
       CAST(count(*) FILTER (WHERE upper(trim(class_code)) = 'EMER') AS BIGINT) AS emergency_visits
FROM cur WHERE period_start IS NOT NULL GROUP BY 1
