-- Coded current rows, rows with a vocabulary concept and unmapped codes per domain.
SELECT 'condition' AS domain, CAST(count(*) AS BIGINT) AS coded_rows,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM concept_lookup k WHERE k.vocabulary = 'SNOMED' AND k.source_code = trim(x.code))) AS BIGINT) AS mapped_rows,
       CAST(count(DISTINCT trim(x.code)) FILTER (WHERE NOT EXISTS (SELECT 1 FROM concept_lookup k WHERE k.vocabulary = 'SNOMED' AND k.source_code = trim(x.code))) AS BIGINT) AS unmapped_codes
FROM (SELECT * FROM conditions QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) x
WHERE x.code IS NOT NULL
UNION ALL
SELECT 'procedure' AS domain, CAST(count(*) AS BIGINT) AS coded_rows,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM concept_lookup k WHERE k.vocabulary = 'SNOMED' AND k.source_code = trim(x.code))) AS BIGINT) AS mapped_rows,
       CAST(count(DISTINCT trim(x.code)) FILTER (WHERE NOT EXISTS (SELECT 1 FROM concept_lookup k WHERE k.vocabulary = 'SNOMED' AND k.source_code = trim(x.code))) AS BIGINT) AS unmapped_codes
FROM (SELECT * FROM procedure_records QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) x
WHERE x.code IS NOT NULL
UNION ALL
SELECT 'drug' AS domain, CAST(count(*) AS BIGINT) AS coded_rows,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM concept_lookup k WHERE k.vocabulary = 'RxNorm' AND k.source_code = trim(x.medication_code))) AS BIGINT) AS mapped_rows,
       CAST(count(DISTINCT trim(x.medication_code)) FILTER (WHERE NOT EXISTS (SELECT 1 FROM concept_lookup k WHERE k.vocabulary = 'RxNorm' AND k.source_code = trim(x.medication_code))) AS BIGINT) AS unmapped_codes
FROM (SELECT * FROM medication_requests QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) x
WHERE x.medication_code IS NOT NULL
UNION ALL
SELECT 'observation' AS domain, CAST(count(*) AS BIGINT) AS coded_rows,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM concept_lookup k WHERE k.vocabulary = 'LOINC' AND k.source_code = trim(x.code))) AS BIGINT) AS mapped_rows,
       CAST(count(DISTINCT trim(x.code)) FILTER (WHERE NOT EXISTS (SELECT 1 FROM concept_lookup k WHERE k.vocabulary = 'LOINC' AND k.source_code = trim(x.code))) AS BIGINT) AS unmapped_codes
FROM (SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) x
WHERE x.code IS NOT NULL
