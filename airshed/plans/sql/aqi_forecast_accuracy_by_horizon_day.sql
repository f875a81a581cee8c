WITH
-- @include pairs
, g AS (
  SELECT CAST(datetime AS DATE) - CAST(issued_at AS DATE) AS days_ahead, count(*) AS pairs, avg(abs(pred_aqi - actual)) AS mae, sqrt(avg((pred_aqi - actual) ^ 2)) AS rmse,
         sum((pred_aqi - actual) ^ 2) AS sse, var_pop(actual) * count(*) AS sst, avg(actual) AS ybar
  FROM pairs GROUP BY days_ahead
)
SELECT CAST(days_ahead AS INTEGER) AS days_ahead, pairs, mae, rmse,
       CASE WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / sst END AS r2,
       CASE WHEN ybar = 0 THEN 0.0 ELSE greatest(0.0, least(100.0, 100 * (1 - mae / ybar))) END AS accuracy
FROM g
