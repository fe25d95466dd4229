-- Per gender: patients and mean (1 dp), minimum and maximum age at 2025.
WITH cur AS (
  SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), p AS (
  SELECT lower(trim(gender)) AS gender, 2025 - TRY_CAST(substr(birth_date_text, 1, 4) AS BIGINT) AS age FROM cur
)
SELECT gender, CAST(count(*) AS BIGINT) AS patient_count,
       sign(avg(age)) * floor(abs(avg(age)) * 10 + 0.5) / 10 AS avg_age,
       CAST(min(age) AS BIGINT) AS min_age, CAST(max(age) AS BIGINT) AS max_age
FROM p GROUP BY gender
