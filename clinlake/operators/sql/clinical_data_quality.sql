-- Per flat table: rows, resources, exact copies, superseded rows, missing codes, orphans.
WITH cur_patients AS (SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1),
cur_encounters AS (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1),
cur_conditions AS (SELECT * FROM conditions QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1),
cur_procedure_records AS (SELECT * FROM procedure_records QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1),
cur_medication_requests AS (SELECT * FROM medication_requests QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1),
cur_observations AS (SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1)
SELECT 'patients' AS table_name,
       CAST((SELECT count(*) FROM patients) AS BIGINT) AS rows,
       CAST((SELECT count(DISTINCT resource_id) FROM patients) AS BIGINT) AS resources,
       CAST((SELECT count(*) FROM patients) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS BIGINT) AS exact_copies,
       CAST((SELECT count(*) FROM patients x WHERE x.version_id < (SELECT max(version_id) FROM patients y WHERE y.resource_id = x.resource_id)) AS BIGINT) AS superseded_rows,
       CAST(NULL AS BIGINT) AS missing_code,
       CAST(NULL AS BIGINT) AS orphan_rows
UNION ALL
SELECT 'encounters' AS table_name,
       CAST((SELECT count(*) FROM encounters) AS BIGINT) AS rows,
       CAST((SELECT count(DISTINCT resource_id) FROM encounters) AS BIGINT) AS resources,
       CAST((SELECT count(*) FROM encounters) - (SELECT count(*) FROM (SELECT DISTINCT * FROM encounters)) AS BIGINT) AS exact_copies,
       CAST((SELECT count(*) FROM encounters x WHERE x.version_id < (SELECT max(version_id) FROM encounters y WHERE y.resource_id = x.resource_id)) AS BIGINT) AS superseded_rows,
       CAST((SELECT count(*) FILTER (WHERE class_code IS NULL) FROM cur_encounters) AS BIGINT) AS missing_code,
       CAST((SELECT count(*) FROM cur_encounters c WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.resource_id = c.patient_id)) AS BIGINT) AS orphan_rows
UNION ALL
SELECT 'conditions' AS table_name,
       CAST((SELECT count(*) FROM conditions) AS BIGINT) AS rows,
       CAST((SELECT count(DISTINCT resource_id) FROM conditions) AS BIGINT) AS resources,
       CAST((SELECT count(*) FROM conditions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM conditions)) AS BIGINT) AS exact_copies,
       CAST((SELECT count(*) FROM conditions x WHERE x.version_id < (SELECT max(version_id) FROM conditions y WHERE y.resource_id = x.resource_id)) AS BIGINT) AS superseded_rows,
       CAST((SELECT count(*) FILTER (WHERE code IS NULL) FROM cur_conditions) AS BIGINT) AS missing_code,
       CAST((SELECT count(*) FROM cur_conditions c WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.resource_id = c.patient_id)) AS BIGINT) AS orphan_rows
UNION ALL
SELECT 'procedure_records' AS table_name,
       CAST((SELECT count(*) FROM procedure_records) AS BIGINT) AS rows,
       CAST((SELECT count(DISTINCT resource_id) FROM procedure_records) AS BIGINT) AS resources,
       CAST((SELECT count(*) FROM procedure_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM procedure_records)) AS BIGINT) AS exact_copies,
       CAST((SELECT count(*) FROM procedure_records x WHERE x.version_id < (SELECT max(version_id) FROM procedure_records y WHERE y.resource_id = x.resource_id)) AS BIGINT) AS superseded_rows,
       CAST((SELECT count(*) FILTER (WHERE code IS NULL) FROM cur_procedure_records) AS BIGINT) AS missing_code,
       CAST((SELECT count(*) FROM cur_procedure_records c WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.resource_id = c.patient_id)) AS BIGINT) AS orphan_rows
UNION ALL
SELECT 'medication_requests' AS table_name,
       CAST((SELECT count(*) FROM medication_requests) AS BIGINT) AS rows,
       CAST((SELECT count(DISTINCT resource_id) FROM medication_requests) AS BIGINT) AS resources,
       CAST((SELECT count(*) FROM medication_requests) - (SELECT count(*) FROM (SELECT DISTINCT * FROM medication_requests)) AS BIGINT) AS exact_copies,
       CAST((SELECT count(*) FROM medication_requests x WHERE x.version_id < (SELECT max(version_id) FROM medication_requests y WHERE y.resource_id = x.resource_id)) AS BIGINT) AS superseded_rows,
       CAST((SELECT count(*) FILTER (WHERE medication_code IS NULL) FROM cur_medication_requests) AS BIGINT) AS missing_code,
       CAST((SELECT count(*) FROM cur_medication_requests c WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.resource_id = c.patient_id)) AS BIGINT) AS orphan_rows
UNION ALL
SELECT 'observations' AS table_name,
       CAST((SELECT count(*) FROM observations) AS BIGINT) AS rows,
       CAST((SELECT count(DISTINCT resource_id) FROM observations) AS BIGINT) AS resources,
       CAST((SELECT count(*) FROM observations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM observations)) AS BIGINT) AS exact_copies,
       CAST((SELECT count(*) FROM observations x WHERE x.version_id < (SELECT max(version_id) FROM observations y WHERE y.resource_id = x.resource_id)) AS BIGINT) AS superseded_rows,
       CAST((SELECT count(*) FILTER (WHERE code IS NULL) FROM cur_observations) AS BIGINT) AS missing_code,
       CAST((SELECT count(*) FROM cur_observations c WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.resource_id = c.patient_id)) AS BIGINT) AS orphan_rows
