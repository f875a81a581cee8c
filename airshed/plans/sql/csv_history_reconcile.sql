WITH
-- @include coerced
, c AS (SELECT * FROM coerced WHERE datetime IS NOT NULL),
t AS (SELECT station_id, datetime, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m, CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END AS relative_humidity_2m, CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END AS dew_point_2m, CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END AS apparent_temperature, CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation, CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain, CASE WHEN isnan(snowfall) THEN NULL ELSE snowfall END AS snowfall, CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END AS surface_pressure, CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END AS cloud_cover, CASE WHEN isnan(windspeed_10m) THEN NULL ELSE windspeed_10m END AS windspeed_10m, CASE WHEN isnan(winddirection_10m) THEN NULL ELSE winddirection_10m END AS winddirection_10m, CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS pm10, CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END AS pm2_5, CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END AS carbon_monoxide, CASE WHEN isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END AS nitrogen_dioxide, CASE WHEN isnan(sulphur_dioxide) THEN NULL ELSE sulphur_dioxide END AS sulphur_dioxide, CASE WHEN isnan(ozone) THEN NULL ELSE ozone END AS ozone, CASE WHEN isnan(aerosol_optical_depth) THEN NULL ELSE aerosol_optical_depth END AS aerosol_optical_depth, CASE WHEN isnan(dust) THEN NULL ELSE dust END AS dust, CASE WHEN isnan(uv_index) THEN NULL ELSE uv_index END AS uv_index FROM readings),
ck AS (SELECT DISTINCT station_id, datetime FROM c),
tk AS (SELECT DISTINCT station_id, datetime FROM t),
bad AS (
  SELECT DISTINCT c.station_id, c.datetime FROM c
  WHERE NOT EXISTS (SELECT 1 FROM t WHERE c.station_id = t.station_id AND c.datetime = t.datetime AND c.temperature_2m IS NOT DISTINCT FROM t.temperature_2m AND c.relative_humidity_2m IS NOT DISTINCT FROM t.relative_humidity_2m AND c.dew_point_2m IS NOT DISTINCT FROM t.dew_point_2m AND c.apparent_temperature IS NOT DISTINCT FROM t.apparent_temperature AND c.precipitation IS NOT DISTINCT FROM t.precipitation AND c.rain IS NOT DISTINCT FROM t.rain AND c.snowfall IS NOT DISTINCT FROM t.snowfall AND c.surface_pressure IS NOT DISTINCT FROM t.surface_pressure AND c.cloud_cover IS NOT DISTINCT FROM t.cloud_cover AND c.windspeed_10m IS NOT DISTINCT FROM t.windspeed_10m AND c.winddirection_10m IS NOT DISTINCT FROM t.winddirection_10m AND c.pm10 IS NOT DISTINCT FROM t.pm10 AND c.pm2_5 IS NOT DISTINCT FROM t.pm2_5 AND c.carbon_monoxide IS NOT DISTINCT FROM t.carbon_monoxide AND c.nitrogen_dioxide IS NOT DISTINCT FROM t.nitrogen_dioxide AND c.sulphur_dioxide IS NOT DISTINCT FROM t.sulphur_dioxide AND c.ozone IS NOT DISTINCT FROM t.ozone AND c.aerosol_optical_depth IS NOT DISTINCT FROM t.aerosol_optical_depth AND c.dust IS NOT DISTINCT FROM t.dust AND c.uv_index IS NOT DISTINCT FROM t.uv_index)
),
k AS (
  SELECT coalesce(ck.station_id, tk.station_id) AS station_id, coalesce(ck.datetime, tk.datetime) AS datetime,
         ck.station_id IS NOT NULL AS in_c, tk.station_id IS NOT NULL AS in_t
  FROM ck FULL JOIN tk ON ck.station_id = tk.station_id AND ck.datetime = tk.datetime
)
SELECT k.station_id,
       count(*) FILTER (WHERE in_c AND NOT in_t) AS only_csv,
       count(*) FILTER (WHERE in_t AND NOT in_c) AS only_table,
       count(*) FILTER (WHERE in_c AND in_t AND bad.station_id IS NULL) AS agree,
       count(*) FILTER (WHERE in_c AND in_t AND bad.station_id IS NOT NULL) AS differ
FROM k LEFT JOIN bad ON k.station_id = bad.station_id AND k.datetime = bad.datetime
GROUP BY k.station_id
