WITH
-- @include polls_decoded
, winners AS (
  SELECT station_id, datetime, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m, CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END AS relative_humidity_2m, CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END AS dew_point_2m, CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END AS apparent_temperature, CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation, CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain, CASE WHEN isnan(snowfall) THEN NULL ELSE snowfall END AS snowfall, CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END AS surface_pressure, CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END AS cloud_cover, CASE WHEN isnan(windspeed_10m) THEN NULL ELSE windspeed_10m END AS windspeed_10m, CASE WHEN isnan(winddirection_10m) THEN NULL ELSE winddirection_10m END AS winddirection_10m, CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS pm10, CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END AS pm2_5, CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END AS carbon_monoxide, CASE WHEN isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END AS nitrogen_dioxide, CASE WHEN isnan(sulphur_dioxide) THEN NULL ELSE sulphur_dioxide END AS sulphur_dioxide, CASE WHEN isnan(ozone) THEN NULL ELSE ozone END AS ozone, CASE WHEN isnan(aerosol_optical_depth) THEN NULL ELSE aerosol_optical_depth END AS aerosol_optical_depth, CASE WHEN isnan(dust) THEN NULL ELSE dust END AS dust, CASE WHEN isnan(uv_index) THEN NULL ELSE uv_index END AS uv_index
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id, datetime ORDER BY polled_at DESC, poll_id DESC) AS rn FROM arrivals)
  WHERE rn = 1
)
SELECT station_id, datetime, temperature_2m, relative_humidity_2m, dew_point_2m, apparent_temperature, precipitation, rain, snowfall, surface_pressure, cloud_cover, windspeed_10m, winddirection_10m, pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone, aerosol_optical_depth, dust, uv_index FROM readings r
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.station_id = r.station_id AND w.datetime = r.datetime)
UNION ALL
SELECT * FROM winners
