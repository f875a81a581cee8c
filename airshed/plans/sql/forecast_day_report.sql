WITH
-- @include latest_run
SELECT station_id, run_id, datetime, pred_aqi,
       CASE WHEN pred_aqi IS NULL OR isnan(pred_aqi) THEN 'No data' WHEN pred_aqi <= 50 THEN 'Good' WHEN pred_aqi <= 100 THEN 'Moderate'
            WHEN pred_aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN pred_aqi <= 200 THEN 'Unhealthy'
            WHEN pred_aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS category,
       CASE WHEN pred_aqi IS NULL OR isnan(pred_aqi) THEN 'N/A' ELSE printf('%.1f', (CASE
           WHEN pred_aqi * 10 - floor(pred_aqi * 10) = 0.5 AND pred_aqi * 2 - (pred_aqi * 10 - pred_aqi * 8) > 0 THEN floor(pred_aqi * 10) + 1
           WHEN pred_aqi * 10 - floor(pred_aqi * 10) = 0.5 AND pred_aqi * 2 - (pred_aqi * 10 - pred_aqi * 8) < 0 THEN floor(pred_aqi * 10)
           ELSE round_even(pred_aqi * 10, 0) END / 10.0::DOUBLE)) END AS pred_text
FROM run_rows WHERE CAST(datetime AS DATE) = DATE '2025-01-20'
