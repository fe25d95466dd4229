-- Days covered by each patient's prescriptions of a medication, one prescription after the other.
WITH RECURSIVE rx AS (
  SELECT patient_id, trim(medication_code) AS medication_code, authored_on AS d, greatest(coalesce(days_supply, 0), 0) AS supply, resource_id
  FROM (SELECT * FROM medication_requests QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) WHERE medication_code IS NOT NULL AND authored_on IS NOT NULL AND status <> 'entered-in-error'
), seen AS (
  SELECT patient_id, CAST(max(period_end) AT TIME ZONE 'UTC' AS DATE) AS last FROM (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) GROUP BY patient_id
), w AS (
  SELECT patient_id, medication_code, min(d) AS first, least(min(d) + 364, any_value(last)) AS last
  FROM rx JOIN seen USING (patient_id) WHERE last IS NOT NULL GROUP BY ALL
), r AS (
  SELECT rx.*, first, w.last, row_number() OVER (PARTITION BY rx.patient_id, rx.medication_code ORDER BY d, resource_id) AS i
  FROM rx JOIN w USING (patient_id, medication_code) WHERE d <= w.last
), walk AS (
  SELECT patient_id, medication_code, i, CAST(d + CAST(supply AS INTEGER) - 1 AS DATE) AS reached, least(CAST(supply AS BIGINT), last - d + 1) AS covered FROM r WHERE i = 1
  UNION ALL
  SELECT r.patient_id, r.medication_code, r.i, CAST(greatest(d, reached + 1) + CAST(supply AS INTEGER) - 1 AS DATE),
         covered + greatest(0, least(CAST(supply AS BIGINT), last - greatest(d, reached + 1) + 1))
  FROM walk k JOIN r ON r.patient_id = k.patient_id AND r.medication_code = k.medication_code AND r.i = k.i + 1
), total AS (SELECT patient_id, medication_code, max(covered) AS covered FROM walk GROUP BY ALL)
SELECT patient_id, medication_code, count(*) AS prescriptions, CAST(any_value(last - first) + 1 AS INTEGER) AS window_days, CAST(any_value(covered) AS INTEGER) AS covered_days,
       any_value(covered) / (any_value(last - first) + 1) AS pdc, CAST(any_value(covered) / (any_value(last - first) + 1) >= 0.8 AS INTEGER) AS adherent
FROM r JOIN total USING (patient_id, medication_code) GROUP BY ALL HAVING count(DISTINCT d) >= 2
