-- Current patients per age band at 2025; unknown ages fall in 65+.
WITH cur AS (
  SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), p AS (SELECT 2025 - TRY_CAST(substr(birth_date_text, 1, 4) AS BIGINT) AS age FROM cur)
SELECT CASE WHEN age < 18 THEN '<18' WHEN age < 40 THEN '18-39' WHEN age < 65 THEN '40-64' ELSE '65+' END AS age_group,
       CAST(count(*) AS BIGINT) AS patient_count
FROM p GROUP BY 1
