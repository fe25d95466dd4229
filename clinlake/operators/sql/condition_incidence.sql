-- New cases per 1,000 person-years: every observed day of every patient, less those after the onset.
WITH seen AS (
  SELECT patient_id, CAST(min(period_start) AT TIME ZONE 'UTC' AS DATE) AS first, CAST(max(period_end) AT TIME ZONE 'UTC' AS DATE) AS last
  FROM (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) GROUP BY patient_id
), days AS (
  SELECT patient_id, CAST(unnest(range(first, last + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM seen WHERE first <= last
), per_year AS (
  SELECT year(day) AS year, count(*) AS n FROM days GROUP BY ALL
), onsets AS (
  SELECT patient_id, trim(code) AS code, min(CAST(onset AT TIME ZONE 'UTC' AS DATE)) AS onset
  FROM (SELECT * FROM conditions QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) WHERE code IS NOT NULL AND onset IS NOT NULL GROUP BY ALL
), lost AS (
  SELECT code, year(day) AS year, count_if(day = onset) AS new_cases, count_if(day > onset) AS n FROM onsets JOIN days USING (patient_id) GROUP BY ALL
)
SELECT code, CAST(year AS INTEGER) AS year, CAST(new_cases AS BIGINT) AS new_cases, (p.n - l.n) / 365.25 AS person_years,
       1000 * new_cases / ((p.n - l.n) / 365.25) AS incidence_per_1000
FROM lost l JOIN per_year p USING (year) WHERE new_cases > 0
