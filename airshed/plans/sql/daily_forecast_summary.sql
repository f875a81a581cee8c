WITH
-- @include latest_run
, g AS (
  SELECT station_id, CAST(datetime AS DATE) AS date,
         count(CASE WHEN isnan(pred_aqi) THEN NULL ELSE pred_aqi END) AS hours,
         avg(CASE WHEN isnan(pred_aqi) THEN NULL ELSE pred_aqi END) AS mean_pred_aqi
  FROM run_rows GROUP BY ALL
)
SELECT station_id, date, hours, mean_pred_aqi, CASE WHEN mean_pred_aqi IS NULL OR isnan(mean_pred_aqi) THEN 'No data' WHEN mean_pred_aqi <= 50 THEN 'Good' WHEN mean_pred_aqi <= 100 THEN 'Moderate'
            WHEN mean_pred_aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN mean_pred_aqi <= 200 THEN 'Unhealthy'
            WHEN mean_pred_aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS category FROM g
