WITH
dec AS (
  SELECT *,
         CASE WHEN weather_json IS NULL THEN 'missing_payload'
              WHEN NOT json_valid(weather_json) THEN 'unparsable'
              WHEN json_type(weather_json, '$.hourly.time') IS DISTINCT FROM 'ARRAY' OR json_type(weather_json, '$.hourly.temperature_2m') IS DISTINCT FROM 'ARRAY' OR json_type(weather_json, '$.hourly.relative_humidity_2m') IS DISTINCT FROM 'ARRAY' OR json_type(weather_json, '$.hourly.dew_point_2m') IS DISTINCT FROM 'ARRAY' OR json_type(weather_json, '$.hourly.apparent_temperature') IS DISTINCT FROM 'ARRAY' OR json_type(weather_json, '$.hourly.precipitation') IS DISTINCT FROM 'ARRAY' OR json_type(weather_json, '$.hourly.rain') IS DISTINCT FROM 'ARRAY' OR json_type(weather_json, '$.hourly.snowfall') IS DISTINCT FROM 'ARRAY' OR json_type(weather_json, '$.hourly.surface_pressure') IS DISTINCT FROM 'ARRAY' OR json_type(weather_json, '$.hourly.cloud_cover') IS DISTINCT FROM 'ARRAY' OR json_type(weather_json, '$.hourly.windspeed_10m') IS DISTINCT FROM 'ARRAY' OR json_type(weather_json, '$.hourly.winddirection_10m') IS DISTINCT FROM 'ARRAY' THEN 'missing_field'
              WHEN json_array_length(weather_json, '$.hourly.temperature_2m') <> json_array_length(weather_json, '$.hourly.time') OR json_array_length(weather_json, '$.hourly.relative_humidity_2m') <> json_array_length(weather_json, '$.hourly.time') OR json_array_length(weather_json, '$.hourly.dew_point_2m') <> json_array_length(weather_json, '$.hourly.time') OR json_array_length(weather_json, '$.hourly.apparent_temperature') <> json_array_length(weather_json, '$.hourly.time') OR json_array_length(weather_json, '$.hourly.precipitation') <> json_array_length(weather_json, '$.hourly.time') OR json_array_length(weather_json, '$.hourly.rain') <> json_array_length(weather_json, '$.hourly.time') OR json_array_length(weather_json, '$.hourly.snowfall') <> json_array_length(weather_json, '$.hourly.time') OR json_array_length(weather_json, '$.hourly.surface_pressure') <> json_array_length(weather_json, '$.hourly.time') OR json_array_length(weather_json, '$.hourly.cloud_cover') <> json_array_length(weather_json, '$.hourly.time') OR json_array_length(weather_json, '$.hourly.windspeed_10m') <> json_array_length(weather_json, '$.hourly.time') OR json_array_length(weather_json, '$.hourly.winddirection_10m') <> json_array_length(weather_json, '$.hourly.time') THEN 'ragged' END AS w_problem,
         CASE WHEN air_json IS NULL THEN 'missing_payload'
              WHEN NOT json_valid(air_json) THEN 'unparsable'
              WHEN json_type(air_json, '$.hourly.time') IS DISTINCT FROM 'ARRAY' OR json_type(air_json, '$.hourly.pm10') IS DISTINCT FROM 'ARRAY' OR json_type(air_json, '$.hourly.pm2_5') IS DISTINCT FROM 'ARRAY' OR json_type(air_json, '$.hourly.carbon_monoxide') IS DISTINCT FROM 'ARRAY' OR json_type(air_json, '$.hourly.nitrogen_dioxide') IS DISTINCT FROM 'ARRAY' OR json_type(air_json, '$.hourly.sulphur_dioxide') IS DISTINCT FROM 'ARRAY' OR json_type(air_json, '$.hourly.ozone') IS DISTINCT FROM 'ARRAY' OR json_type(air_json, '$.hourly.aerosol_optical_depth') IS DISTINCT FROM 'ARRAY' OR json_type(air_json, '$.hourly.dust') IS DISTINCT FROM 'ARRAY' OR json_type(air_json, '$.hourly.uv_index') IS DISTINCT FROM 'ARRAY' THEN 'missing_field'
              WHEN json_array_length(air_json, '$.hourly.pm10') <> json_array_length(air_json, '$.hourly.time') OR json_array_length(air_json, '$.hourly.pm2_5') <> json_array_length(air_json, '$.hourly.time') OR json_array_length(air_json, '$.hourly.carbon_monoxide') <> json_array_length(air_json, '$.hourly.time') OR json_array_length(air_json, '$.hourly.nitrogen_dioxide') <> json_array_length(air_json, '$.hourly.time') OR json_array_length(air_json, '$.hourly.sulphur_dioxide') <> json_array_length(air_json, '$.hourly.time') OR json_array_length(air_json, '$.hourly.ozone') <> json_array_length(air_json, '$.hourly.time') OR json_array_length(air_json, '$.hourly.aerosol_optical_depth') <> json_array_length(air_json, '$.hourly.time') OR json_array_length(air_json, '$.hourly.dust') <> json_array_length(air_json, '$.hourly.time') OR json_array_length(air_json, '$.hourly.uv_index') <> json_array_length(air_json, '$.hourly.time') THEN 'ragged' END AS a_problem,
         false AS http_bad
  FROM archive_chunks
)
SELECT chunk_id, station_id, coalesce(w_problem, a_problem) AS reason,
       CASE WHEN w_problem IS NOT NULL THEN 'weather' ELSE 'air' END AS feed
FROM dec
WHERE w_problem IS NOT NULL OR a_problem IS NOT NULL
