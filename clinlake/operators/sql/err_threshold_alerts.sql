-- Quarters where a hospital's reported ERR for a category crosses 1.0.
WITH m AS (
  SELECT *, CASE upper(trim(category)) WHEN 'AMI' THEN 'AMI' WHEN 'HF' THEN 'HF' WHEN 'PNEUMONIA' THEN 'Pneumonia'
              WHEN 'COPD' THEN 'COPD' WHEN 'CABG' THEN 'CABG' WHEN 'THA_TKA' THEN 'THA_TKA' END AS cat
  FROM hospital_condition_mix
), cur AS (
  SELECT * FROM m WHERE cat IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hospital_id, fiscal_quarter, cat
                             ORDER BY reported_at DESC, discharges DESC NULLS LAST, readmission_rate_pct DESC NULLS LAST) = 1
), nat(cat, e) AS (
  VALUES ('AMI', 0.155), ('HF', 0.215), ('Pneumonia', 0.160), ('COPD', 0.195), ('CABG', 0.125), ('THA_TKA', 0.045)
), e AS (
  SELECT c.hospital_id, c.cat, c.fiscal_quarter, c.readmission_rate_pct / 100.0 / CAST(n.e AS DOUBLE) AS err
  FROM cur c JOIN nat n USING (cat) WHERE c.readmission_rate_pct IS NOT NULL
), l AS (
  SELECT *, lag(err) OVER (PARTITION BY hospital_id, cat ORDER BY fiscal_quarter) AS previous_err FROM e
)
SELECT hospital_id, cat AS category, fiscal_quarter, previous_err, err,
       CASE WHEN err > 1.0 AND previous_err <= 1.0 THEN 'above' ELSE 'below' END AS direction
FROM l
WHERE previous_err IS NOT NULL
  AND ((err > 1.0 AND previous_err <= 1.0) OR (err <= 1.0 AND previous_err > 1.0))
