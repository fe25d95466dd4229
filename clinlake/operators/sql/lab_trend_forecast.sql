-- Twelve-month forecasts per lab series: least-squares trend in months since 2019-01 plus the mean residual of the calendar month.
WITH s AS (
WITH cur AS (
  SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY version_id DESC) = 1
), v AS (
  SELECT trim(code) AS code, value, effective_date FROM cur
  WHERE value IS NOT NULL AND code IS NOT NULL AND effective_date IS NOT NULL
), top AS (SELECT code FROM v GROUP BY code ORDER BY count(*) DESC, code LIMIT 10)
SELECT code, CAST(date_trunc('month', effective_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS value_count,
       avg(value) AS mean_value
FROM v WHERE code IN (SELECT code FROM top) GROUP BY 1, 2
), t AS (
  SELECT code, month, mean_value AS y, (year(month) - 2019) * 12 + month(month) - 1 AS t
  FROM s WHERE month >= DATE '2019-01-01'
), fit AS (
  SELECT code,
         CASE WHEN count(*) > 1 THEN regr_slope(y, t) ELSE 0.0 END AS b,
         CASE WHEN count(*) > 1 THEN regr_intercept(y, t) ELSE avg(y) END AS a,
         max(t) AS tl, max(month) AS lm
  FROM t GROUP BY code
), res AS (
  SELECT t.code, month(t.month) AS k, avg(t.y - (fit.a + fit.b * t.t)) AS s FROM t JOIN fit USING (code) GROUP BY 1, 2
), ahead AS (
  SELECT fit.*, h.range AS h, CAST(fit.lm + to_months(CAST(h.range AS INTEGER)) AS DATE) AS forecast_month
  FROM fit CROSS JOIN range(1, 13) h
)
SELECT ahead.code, ahead.forecast_month, ahead.a + ahead.b * (ahead.tl + ahead.h) + coalesce(res.s, 0.0) AS forecast_value
FROM ahead LEFT JOIN res ON res.code = ahead.code AND res.k = month(ahead.forecast_month)
