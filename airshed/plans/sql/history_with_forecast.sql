WITH
-- @include latest_run
,
-- @include serve_lags
, act AS (
  SELECT station_id, datetime, aqi AS value, 'actual' AS series FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY datetime DESC, aqi DESC NULLS LAST, temperature_2m DESC NULLS LAST, relative_humidity_2m DESC NULLS LAST, dew_point_2m DESC NULLS LAST, apparent_temperature DESC NULLS LAST, precipitation DESC NULLS LAST, rain DESC NULLS LAST, snowfall DESC NULLS LAST, surface_pressure DESC NULLS LAST, cloud_cover DESC NULLS LAST, windspeed_10m DESC NULLS LAST, winddirection_10m DESC NULLS LAST, pm10 DESC NULLS LAST, pm2_5 DESC NULLS LAST, carbon_monoxide DESC NULLS LAST, nitrogen_dioxide DESC NULLS LAST, sulphur_dioxide DESC NULLS LAST, ozone DESC NULLS LAST, aerosol_optical_depth DESC NULLS LAST, dust DESC NULLS LAST, uv_index DESC NULLS LAST) AS rn
    FROM serve_lags WHERE datetime <= TIMESTAMP '2025-01-20 00:00:00'
  ) WHERE rn <= 200
)
SELECT * FROM act
UNION ALL
SELECT station_id, datetime, pred_aqi AS value, 'forecast' AS series FROM run_rows
