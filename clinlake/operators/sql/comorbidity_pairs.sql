-- Condition code pairs held by more than ten patients, top 20.
WITH cur AS (
  SELECT * FROM conditions QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), held AS (SELECT DISTINCT patient_id, trim(code) AS code FROM cur WHERE code IS NOT NULL)
SELECT a.code AS code_a, b.code AS code_b, CAST(count(*) AS BIGINT) AS shared_patients
FROM held a JOIN held b ON a.patient_id = b.patient_id AND a.code < b.code
GROUP BY 1, 2 HAVING count(*) > 10
ORDER BY shared_patients DESC, code_a, code_b LIMIT 20
