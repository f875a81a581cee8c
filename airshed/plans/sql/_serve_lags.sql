-- @include scored
, clean AS (SELECT station_id, datetime, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m, CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END AS relative_humidity_2m, CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END AS dew_point_2m, CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END AS apparent_temperature, CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation, CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain, CASE WHEN isnan(snowfall) THEN NULL ELSE snowfall END AS snowfall, CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END AS surface_pressure, CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END AS cloud_cover, CASE WHEN isnan(windspeed_10m) THEN NULL ELSE windspeed_10m END AS windspeed_10m, CASE WHEN isnan(winddirection_10m) THEN NULL ELSE winddirection_10m END AS winddirection_10m, CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS pm10, CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END AS pm2_5, CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END AS carbon_monoxide, CASE WHEN isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END AS nitrogen_dioxide, CASE WHEN isnan(sulphur_dioxide) THEN NULL ELSE sulphur_dioxide END AS sulphur_dioxide, CASE WHEN isnan(ozone) THEN NULL ELSE ozone END AS ozone, CASE WHEN isnan(aerosol_optical_depth) THEN NULL ELSE aerosol_optical_depth END AS aerosol_optical_depth, CASE WHEN isnan(dust) THEN NULL ELSE dust END AS dust, CASE WHEN isnan(uv_index) THEN NULL ELSE uv_index END AS uv_index, aqi FROM scored),
lagged AS (
  SELECT *, lag(aqi, 1) OVER w AS aqi_lag_1,
         lag(aqi, 2) OVER w AS aqi_lag_2,
         lag(aqi, 3) OVER w AS aqi_lag_3,
         lag(aqi, 4) OVER w AS aqi_lag_4,
         lag(aqi, 5) OVER w AS aqi_lag_5,
         lag(aqi, 6) OVER w AS aqi_lag_6,
         lag(aqi, 7) OVER w AS aqi_lag_7,
         lag(aqi, 8) OVER w AS aqi_lag_8,
         lag(aqi, 9) OVER w AS aqi_lag_9,
         lag(aqi, 10) OVER w AS aqi_lag_10,
         lag(aqi, 11) OVER w AS aqi_lag_11,
         lag(aqi, 12) OVER w AS aqi_lag_12,
         lag(aqi, 13) OVER w AS aqi_lag_13,
         lag(aqi, 14) OVER w AS aqi_lag_14,
         lag(aqi, 15) OVER w AS aqi_lag_15,
         lag(aqi, 16) OVER w AS aqi_lag_16,
         lag(aqi, 17) OVER w AS aqi_lag_17,
         lag(aqi, 18) OVER w AS aqi_lag_18,
         lag(aqi, 19) OVER w AS aqi_lag_19,
         lag(aqi, 20) OVER w AS aqi_lag_20,
         lag(aqi, 21) OVER w AS aqi_lag_21,
         lag(aqi, 22) OVER w AS aqi_lag_22,
         lag(aqi, 23) OVER w AS aqi_lag_23,
         lag(aqi, 24) OVER w AS aqi_lag_24
  FROM clean
  WINDOW w AS (PARTITION BY station_id ORDER BY datetime, aqi NULLS FIRST, temperature_2m NULLS FIRST, relative_humidity_2m NULLS FIRST, dew_point_2m NULLS FIRST, apparent_temperature NULLS FIRST, precipitation NULLS FIRST, rain NULLS FIRST, snowfall NULLS FIRST, surface_pressure NULLS FIRST, cloud_cover NULLS FIRST, windspeed_10m NULLS FIRST, winddirection_10m NULLS FIRST, pm10 NULLS FIRST, pm2_5 NULLS FIRST, carbon_monoxide NULLS FIRST, nitrogen_dioxide NULLS FIRST, sulphur_dioxide NULLS FIRST, ozone NULLS FIRST, aerosol_optical_depth NULLS FIRST, dust NULLS FIRST, uv_index NULLS FIRST)
),
serve_lags AS (SELECT * FROM lagged WHERE station_id IS NOT NULL AND datetime IS NOT NULL AND aqi IS NOT NULL AND temperature_2m IS NOT NULL AND relative_humidity_2m IS NOT NULL AND dew_point_2m IS NOT NULL AND apparent_temperature IS NOT NULL AND precipitation IS NOT NULL AND rain IS NOT NULL AND snowfall IS NOT NULL AND surface_pressure IS NOT NULL AND cloud_cover IS NOT NULL AND windspeed_10m IS NOT NULL AND winddirection_10m IS NOT NULL AND pm10 IS NOT NULL AND pm2_5 IS NOT NULL AND carbon_monoxide IS NOT NULL AND nitrogen_dioxide IS NOT NULL AND sulphur_dioxide IS NOT NULL AND ozone IS NOT NULL AND aerosol_optical_depth IS NOT NULL AND dust IS NOT NULL AND uv_index IS NOT NULL AND aqi_lag_1 IS NOT NULL AND aqi_lag_2 IS NOT NULL AND aqi_lag_3 IS NOT NULL AND aqi_lag_4 IS NOT NULL AND aqi_lag_5 IS NOT NULL AND aqi_lag_6 IS NOT NULL AND aqi_lag_7 IS NOT NULL AND aqi_lag_8 IS NOT NULL AND aqi_lag_9 IS NOT NULL AND aqi_lag_10 IS NOT NULL AND aqi_lag_11 IS NOT NULL AND aqi_lag_12 IS NOT NULL AND aqi_lag_13 IS NOT NULL AND aqi_lag_14 IS NOT NULL AND aqi_lag_15 IS NOT NULL AND aqi_lag_16 IS NOT NULL AND aqi_lag_17 IS NOT NULL AND aqi_lag_18 IS NOT NULL AND aqi_lag_19 IS NOT NULL AND aqi_lag_20 IS NOT NULL AND aqi_lag_21 IS NOT NULL AND aqi_lag_22 IS NOT NULL AND aqi_lag_23 IS NOT NULL AND aqi_lag_24 IS NOT NULL)
