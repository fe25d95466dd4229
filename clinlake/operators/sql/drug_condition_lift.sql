-- Medication and condition codes held by common patients, with lift.
WITH meds AS (
  SELECT * FROM medication_requests QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), cond AS (
  SELECT * FROM conditions QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), d AS (SELECT DISTINCT patient_id, trim(medication_code) AS medication_code FROM meds WHERE medication_code IS NOT NULL),
c AS (SELECT DISTINCT patient_id, trim(code) AS condition_code FROM cond WHERE code IS NOT NULL),
pop AS (SELECT count(DISTINCT resource_id) AS p FROM patients),
b AS (SELECT d.medication_code, c.condition_code, count(*) AS n FROM d JOIN c USING (patient_id) GROUP BY 1, 2),
dp AS (SELECT medication_code, count(*) AS n FROM d GROUP BY 1),
cp AS (SELECT condition_code, count(*) AS n FROM c GROUP BY 1)
SELECT b.medication_code, b.condition_code, CAST(b.n AS BIGINT) AS both_patients, CAST(dp.n AS BIGINT) AS drug_patients,
       CAST(cp.n AS BIGINT) AS condition_patients, b.n * CAST(pop.p AS DOUBLE) / (dp.n * cp.n) AS lift
FROM b JOIN dp USING (medication_code) JOIN cp USING (condition_code), pop
