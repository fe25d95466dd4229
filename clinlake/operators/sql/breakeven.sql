-- Per hospital and category: break-even rate, rate cut needed and readmissions to prevent.
WITH e AS (
WITH m AS (
  SELECT *, CASE upper(trim(category)) WHEN 'AMI' THEN 'AMI' WHEN 'HF' THEN 'HF' WHEN 'PNEUMONIA' THEN 'Pneumonia'
              WHEN 'COPD' THEN 'COPD' WHEN 'CABG' THEN 'CABG' WHEN 'THA_TKA' THEN 'THA_TKA' END AS cat
  FROM hospital_condition_mix
  WHERE fiscal_quarter >= DATE '2024-01-01' AND fiscal_quarter < DATE '2025-01-01'
), cur AS (
  SELECT * FROM m WHERE cat IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hospital_id, fiscal_quarter, cat
                             ORDER BY reported_at DESC, discharges DESC NULLS LAST, readmission_rate_pct DESC NULLS LAST) = 1
), nat(cat, e, c) AS (
  VALUES ('AMI', 0.155, 14800.0), ('HF', 0.215, 13500.0), ('Pneumonia', 0.160, 12200.0),
         ('COPD', 0.195, 11800.0), ('CABG', 0.125, 25000.0), ('THA_TKA', 0.045, 16500.0)
), a AS (
  SELECT hospital_id, cat,
         CAST(coalesce(sum(discharges) FILTER (WHERE discharges IS NOT NULL AND readmission_rate_pct IS NOT NULL), 0) AS BIGINT) AS d,
         sum(discharges * readmission_rate_pct / 100.0) FILTER (WHERE discharges IS NOT NULL AND readmission_rate_pct IS NOT NULL) AS r
  FROM cur GROUP BY 1, 2
), b AS (
  SELECT a.hospital_id, a.cat, a.d, CASE WHEN a.d = 0 THEN NULL ELSE a.r / a.d END AS rate, CAST(n.e AS DOUBLE) AS e, CAST(n.c AS DOUBLE) AS c
  FROM a JOIN nat n USING (cat)
)
SELECT hospital_id, cat AS category, d AS discharges, rate AS readmission_rate, e AS national_rate, rate / e AS err,
       greatest(0.0, d * (rate - e)) AS excess_readmissions, greatest(0.0, d * (rate - e)) * c AS excess_cost
FROM b
)
SELECT hospital_id, category, national_rate AS breakeven_rate,
       greatest(0.0, readmission_rate - national_rate) AS rate_reduction_needed,
       CAST(ceil(round(coalesce(excess_readmissions, 0.0), 6)) AS BIGINT) AS readmissions_to_prevent
FROM e WHERE readmission_rate IS NOT NULL
