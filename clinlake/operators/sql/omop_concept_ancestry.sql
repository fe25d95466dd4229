-- Condition records and persons per concept, direct and rolled up through the hierarchy.
WITH cur AS (
  SELECT * FROM conditions QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), r AS (
  SELECT c.resource_id, c.patient_id, l.concept_id AS leaf
  FROM cur c JOIN concept_lookup l ON l.vocabulary = 'SNOMED' AND l.source_code = trim(c.code) WHERE l.concept_id <> 0
), pairs AS (
  SELECT DISTINCT leaf, leaf AS concept_id FROM r
  UNION SELECT descendant_concept_id, ancestor_concept_id FROM concept_ancestor
)
SELECT p.concept_id, any_value(l.concept_name) AS concept_name,
       count(DISTINCT resource_id) FILTER (WHERE r.leaf = p.concept_id) AS record_count,
       count(DISTINCT patient_id) FILTER (WHERE r.leaf = p.concept_id) AS person_count,
       count(DISTINCT resource_id) AS rolled_up_records, count(DISTINCT patient_id) AS rolled_up_persons
FROM r JOIN pairs p ON p.leaf = r.leaf LEFT JOIN concept_lookup l ON l.concept_id = p.concept_id
GROUP BY p.concept_id
