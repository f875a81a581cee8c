WITH c AS (
  SELECT run_id, step, pred_aqi,
         CASE
           WHEN pred_aqi IS NULL OR isnan(pred_aqi) THEN 'No data'
           WHEN pred_aqi <= 50 THEN 'Good'
           WHEN pred_aqi <= 100 THEN 'Moderate'
           WHEN pred_aqi <= 150 THEN 'Unhealthy for Sensitive Groups'
           WHEN pred_aqi <= 200 THEN 'Unhealthy'
           WHEN pred_aqi <= 300 THEN 'Very Unhealthy'
           ELSE 'Hazardous'
         END AS category
  FROM issued_forecasts
)
SELECT run_id, step, pred_aqi, category,
       CASE category
         WHEN 'No data' THEN '#95A5A6' WHEN 'Good' THEN '#2ECC71' WHEN 'Moderate' THEN '#F1C40F'
         WHEN 'Unhealthy for Sensitive Groups' THEN '#E67E22' WHEN 'Unhealthy' THEN '#E74C3C'
         WHEN 'Very Unhealthy' THEN '#8E44AD' ELSE '#7E0023'
       END AS colour
FROM c
