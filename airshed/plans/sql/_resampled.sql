per_hour AS (
  SELECT station_id, date_trunc('hour', datetime) AS datetime,
         avg(CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END) AS temperature_2m, avg(CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END) AS relative_humidity_2m, avg(CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END) AS dew_point_2m, avg(CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END) AS apparent_temperature, avg(CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END) AS precipitation, avg(CASE WHEN isnan(rain) THEN NULL ELSE rain END) AS rain, avg(CASE WHEN isnan(snowfall) THEN NULL ELSE snowfall END) AS snowfall, avg(CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END) AS surface_pressure, avg(CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END) AS cloud_cover, avg(CASE WHEN isnan(windspeed_10m) THEN NULL ELSE windspeed_10m END) AS windspeed_10m, avg(CASE WHEN isnan(winddirection_10m) THEN NULL ELSE winddirection_10m END) AS winddirection_10m, avg(CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END) AS pm10, avg(CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END) AS pm2_5, avg(CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END) AS carbon_monoxide, avg(CASE WHEN isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END) AS nitrogen_dioxide, avg(CASE WHEN isnan(sulphur_dioxide) THEN NULL ELSE sulphur_dioxide END) AS sulphur_dioxide, avg(CASE WHEN isnan(ozone) THEN NULL ELSE ozone END) AS ozone, avg(CASE WHEN isnan(aerosol_optical_depth) THEN NULL ELSE aerosol_optical_depth END) AS aerosol_optical_depth, avg(CASE WHEN isnan(dust) THEN NULL ELSE dust END) AS dust, avg(CASE WHEN isnan(uv_index) THEN NULL ELSE uv_index END) AS uv_index
  FROM readings GROUP BY ALL
),
span AS (
  SELECT station_id, min(datetime) AS t0, max(datetime) AS t1 FROM per_hour GROUP BY station_id
),
hours AS (
  SELECT station_id, unnest(generate_series(t0, t1, INTERVAL 1 HOUR)) AS datetime FROM span
),
resampled AS (
  SELECT h.station_id, h.datetime, p.temperature_2m, p.relative_humidity_2m, p.dew_point_2m, p.apparent_temperature, p.precipitation, p.rain, p.snowfall, p.surface_pressure, p.cloud_cover, p.windspeed_10m, p.winddirection_10m, p.pm10, p.pm2_5, p.carbon_monoxide, p.nitrogen_dioxide, p.sulphur_dioxide, p.ozone, p.aerosol_optical_depth, p.dust, p.uv_index
  FROM hours h LEFT JOIN per_hour p ON h.station_id = p.station_id AND h.datetime = p.datetime
)
