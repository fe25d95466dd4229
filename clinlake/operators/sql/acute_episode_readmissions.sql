-- Hospital episodes built by walking through each patient's stays, and their readmissions.
WITH RECURSIVE visits AS (
  SELECT resource_id AS id, patient_id, hospital_id, period_start AS s, period_end AS e, coalesce(lower(trim(discharge_disposition)), '') AS way
  FROM (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1) WHERE upper(trim(class_code)) IN ('IMP', 'EMER')
), f AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY s, id) AS i FROM visits WHERE e IS NOT NULL
), walk AS (
  SELECT patient_id, i, id AS episode_id, s AS episode_start, e, way, hospital_id, 1 AS n FROM f WHERE i = 1
  UNION ALL
  SELECT f.patient_id, f.i, CASE WHEN joins THEN w.episode_id ELSE f.id END, CASE WHEN joins THEN w.episode_start ELSE f.s END,
         CASE WHEN joins AND w.e > f.e THEN w.e ELSE f.e END, CASE WHEN joins AND w.e > f.e THEN w.way ELSE f.way END,
         CASE WHEN joins AND w.e > f.e THEN w.hospital_id ELSE f.hospital_id END, CASE WHEN joins THEN w.n + 1 ELSE 1 END
  FROM walk w JOIN f ON f.patient_id = w.patient_id AND f.i = w.i + 1,
       LATERAL (SELECT f.s <= w.e + CASE WHEN w.way = 'other-hcf' THEN INTERVAL 24 HOUR ELSE INTERVAL 0 HOUR END AS joins)
), episodes AS (
  SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY episode_id ORDER BY i DESC) = 1
), p AS (
  SELECT *, lag(e) OVER (PARTITION BY patient_id ORDER BY i) AS before FROM episodes
)
SELECT episode_id, patient_id, hospital_id, episode_start, e AS episode_end, CAST(n AS BIGINT) AS visits, CAST(way = 'exp' AS INTEGER) AS died,
       CAST(way <> 'exp' AND (before IS NULL OR episode_start - before >= INTERVAL 91 DAY) AS INTEGER) AS index_episode,
       CAST(EXISTS (SELECT 1 FROM visits v WHERE v.patient_id = p.patient_id AND v.s <= p.e + INTERVAL 30 DAY
                    AND v.s > p.e + CASE WHEN p.way = 'other-hcf' THEN INTERVAL 24 HOUR ELSE INTERVAL 0 HOUR END) AS INTEGER) AS readmitted_30d
FROM p
