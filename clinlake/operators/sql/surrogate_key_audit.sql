-- Surrogate-id collisions per flat table.
SELECT 'patients' AS table_name, CAST(sum(n) AS BIGINT) AS distinct_resource_ids,
       CAST(count(*) AS BIGINT) AS distinct_surrogate_ids, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS colliding_ids
FROM (SELECT ('0x' || substr(md5(resource_id), 1, 15))::UBIGINT AS sid, count(DISTINCT resource_id) AS n
      FROM patients WHERE resource_id IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'encounters' AS table_name, CAST(sum(n) AS BIGINT) AS distinct_resource_ids,
       CAST(count(*) AS BIGINT) AS distinct_surrogate_ids, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS colliding_ids
FROM (SELECT ('0x' || substr(md5(resource_id), 1, 15))::UBIGINT AS sid, count(DISTINCT resource_id) AS n
      FROM encounters WHERE resource_id IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'conditions' AS table_name, CAST(sum(n) AS BIGINT) AS distinct_resource_ids,
       CAST(count(*) AS BIGINT) AS distinct_surrogate_ids, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS colliding_ids
FROM (SELECT ('0x' || substr(md5(resource_id), 1, 15))::UBIGINT AS sid, count(DISTINCT resource_id) AS n
      FROM conditions WHERE resource_id IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'procedure_records' AS table_name, CAST(sum(n) AS BIGINT) AS distinct_resource_ids,
       CAST(count(*) AS BIGINT) AS distinct_surrogate_ids, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS colliding_ids
FROM (SELECT ('0x' || substr(md5(resource_id), 1, 15))::UBIGINT AS sid, count(DISTINCT resource_id) AS n
      FROM procedure_records WHERE resource_id IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'medication_requests' AS table_name, CAST(sum(n) AS BIGINT) AS distinct_resource_ids,
       CAST(count(*) AS BIGINT) AS distinct_surrogate_ids, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS colliding_ids
FROM (SELECT ('0x' || substr(md5(resource_id), 1, 15))::UBIGINT AS sid, count(DISTINCT resource_id) AS n
      FROM medication_requests WHERE resource_id IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'observations' AS table_name, CAST(sum(n) AS BIGINT) AS distinct_resource_ids,
       CAST(count(*) AS BIGINT) AS distinct_surrogate_ids, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS colliding_ids
FROM (SELECT ('0x' || substr(md5(resource_id), 1, 15))::UBIGINT AS sid, count(DISTINCT resource_id) AS n
      FROM observations WHERE resource_id IS NOT NULL GROUP BY 1)
