WITH
-- @include pairs
,
latest AS (
  SELECT DISTINCT ON (station_id) station_id, run_id FROM fd ORDER BY station_id, issued_at DESC, run_id DESC
),
pools AS (
  SELECT (step - 1) // 24 AS day, count(*) AS errors,
         quantile_cont(actual - pred_aqi, 0.1) AS low, quantile_cont(actual - pred_aqi, 0.9) AS high
  FROM pairs WHERE (station_id, run_id) NOT IN (SELECT (station_id, run_id) FROM latest) GROUP BY 1
),
rows_ AS (
  SELECT fd.* REPLACE (CASE WHEN isnan(pred_aqi) THEN NULL ELSE pred_aqi END AS pred_aqi)
  FROM fd JOIN latest USING (station_id, run_id)
)
SELECT station_id, run_id, step, datetime, pred_aqi, coalesce(errors, 0) AS errors, pred_aqi + low AS low, pred_aqi + high AS high
FROM rows_ LEFT JOIN pools ON (step - 1) // 24 = day
