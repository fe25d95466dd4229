-- Condition and drug eras: records of a person and concept joined over gaps of up to 30 days.
WITH r AS (
  SELECT 'condition' AS domain, c.resource_id, ('0x' || substr(md5(patient_id), 1, 15))::UBIGINT::BIGINT AS person_id, concept_id,
         CAST(onset AT TIME ZONE 'UTC' AS DATE) AS s, CAST(abatement AT TIME ZONE 'UTC' AS DATE) AS e
  FROM (SELECT * FROM conditions QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) c JOIN concept_lookup l ON l.vocabulary = 'SNOMED' AND l.source_code = trim(c.code)
  UNION ALL
  SELECT 'drug', c.resource_id, ('0x' || substr(md5(patient_id), 1, 15))::UBIGINT::BIGINT, concept_id, authored_on, authored_on + CAST(coalesce(days_supply, 0) AS INTEGER)
  FROM (SELECT * FROM medication_requests QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) c JOIN concept_lookup l ON l.vocabulary = 'RxNorm' AND l.source_code = trim(c.medication_code)
), f AS (
  SELECT *, greatest(s, coalesce(e, s)) AS t FROM r WHERE s IS NOT NULL AND concept_id <> 0
), o AS (
  SELECT *, max(t) OVER (PARTITION BY domain, person_id, concept_id ORDER BY s, t, resource_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM f
), g AS (
  SELECT *, sum(CASE WHEN s - reached <= 30 THEN 0 ELSE 1 END)
              OVER (PARTITION BY domain, person_id, concept_id ORDER BY s, t, resource_id) AS era FROM o
)
SELECT domain, person_id, concept_id, min(s) AS era_start_date, max(t) AS era_end_date, count(*) AS occurrence_count
FROM g GROUP BY domain, person_id, concept_id, era
