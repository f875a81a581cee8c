WITH RECURSIVE
-- @include serve_lags
, ranked AS (
  SELECT station_id, datetime, aqi,
         row_number() OVER (PARTITION BY station_id ORDER BY datetime DESC, aqi DESC NULLS LAST, temperature_2m DESC NULLS LAST, relative_humidity_2m DESC NULLS LAST, dew_point_2m DESC NULLS LAST, apparent_temperature DESC NULLS LAST, precipitation DESC NULLS LAST, rain DESC NULLS LAST, snowfall DESC NULLS LAST, surface_pressure DESC NULLS LAST, cloud_cover DESC NULLS LAST, windspeed_10m DESC NULLS LAST, winddirection_10m DESC NULLS LAST, pm10 DESC NULLS LAST, pm2_5 DESC NULLS LAST, carbon_monoxide DESC NULLS LAST, nitrogen_dioxide DESC NULLS LAST, sulphur_dioxide DESC NULLS LAST, ozone DESC NULLS LAST, aerosol_optical_depth DESC NULLS LAST, dust DESC NULLS LAST, uv_index DESC NULLS LAST) AS rn
  FROM serve_lags
),
seed AS (
  SELECT station_id, max(datetime) AS t0, list(aqi ORDER BY rn DESC) AS h
  FROM ranked WHERE rn <= 24 GROUP BY station_id HAVING count(*) = 24
),
f(station_id, t0, step, h, pred) AS (
  SELECT station_id, t0, 0, h, CAST(NULL AS DOUBLE) FROM seed
  UNION ALL
  SELECT station_id, t0, step + 1, list_concat(h[2:24], [0.5 * h[24] + 0.25 * h[23] + 0.25 * h[1]]), 0.5 * h[24] + 0.25 * h[23] + 0.25 * h[1]
  FROM f WHERE step < 72
)
SELECT station_id, CAST(step AS INTEGER) AS step, t0 + step * INTERVAL 1 HOUR AS datetime, pred AS pred_aqi
FROM f WHERE step >= 1
