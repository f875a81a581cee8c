p AS (SELECT DISTINCT ON (poll_id) * FROM polls ORDER BY poll_id),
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
         http_status <> 200 AS http_bad
  FROM p
),
wrows_pos AS (
  SELECT *, unnest(range(CAST(json_array_length(weather_json, '$.hourly.time') AS BIGINT))) AS pos FROM dec WHERE NOT http_bad AND w_problem IS NULL
),
wrows AS (
  SELECT poll_id, station_id, polled_at, CAST(pos AS INTEGER) AS position,
         TRY_CAST(json_extract_string(weather_json, '$.hourly.time[' || pos || ']') AS TIMESTAMP) AS datetime,
         CAST(json_extract(weather_json, '$.hourly.temperature_2m[' || pos || ']') AS DOUBLE) AS temperature_2m,
         CAST(json_extract(weather_json, '$.hourly.relative_humidity_2m[' || pos || ']') AS DOUBLE) AS relative_humidity_2m,
         CAST(json_extract(weather_json, '$.hourly.dew_point_2m[' || pos || ']') AS DOUBLE) AS dew_point_2m,
         CAST(json_extract(weather_json, '$.hourly.apparent_temperature[' || pos || ']') AS DOUBLE) AS apparent_temperature,
         CAST(json_extract(weather_json, '$.hourly.precipitation[' || pos || ']') AS DOUBLE) AS precipitation,
         CAST(json_extract(weather_json, '$.hourly.rain[' || pos || ']') AS DOUBLE) AS rain,
         CAST(json_extract(weather_json, '$.hourly.snowfall[' || pos || ']') AS DOUBLE) AS snowfall,
         CAST(json_extract(weather_json, '$.hourly.surface_pressure[' || pos || ']') AS DOUBLE) AS surface_pressure,
         CAST(json_extract(weather_json, '$.hourly.cloud_cover[' || pos || ']') AS DOUBLE) AS cloud_cover,
         CAST(json_extract(weather_json, '$.hourly.windspeed_10m[' || pos || ']') AS DOUBLE) AS windspeed_10m,
         CAST(json_extract(weather_json, '$.hourly.winddirection_10m[' || pos || ']') AS DOUBLE) AS winddirection_10m
  FROM wrows_pos
),
arows_pos AS (
  SELECT *, unnest(range(CAST(json_array_length(air_json, '$.hourly.time') AS BIGINT))) AS pos FROM dec WHERE NOT http_bad AND a_problem IS NULL
),
arows AS (
  SELECT poll_id, CAST(pos AS INTEGER) AS position,
         TRY_CAST(json_extract_string(air_json, '$.hourly.time[' || pos || ']') AS TIMESTAMP) AS datetime,
         CAST(json_extract(air_json, '$.hourly.pm10[' || pos || ']') AS DOUBLE) AS pm10,
         CAST(json_extract(air_json, '$.hourly.pm2_5[' || pos || ']') AS DOUBLE) AS pm2_5,
         CAST(json_extract(air_json, '$.hourly.carbon_monoxide[' || pos || ']') AS DOUBLE) AS carbon_monoxide,
         CAST(json_extract(air_json, '$.hourly.nitrogen_dioxide[' || pos || ']') AS DOUBLE) AS nitrogen_dioxide,
         CAST(json_extract(air_json, '$.hourly.sulphur_dioxide[' || pos || ']') AS DOUBLE) AS sulphur_dioxide,
         CAST(json_extract(air_json, '$.hourly.ozone[' || pos || ']') AS DOUBLE) AS ozone,
         CAST(json_extract(air_json, '$.hourly.aerosol_optical_depth[' || pos || ']') AS DOUBLE) AS aerosol_optical_depth,
         CAST(json_extract(air_json, '$.hourly.dust[' || pos || ']') AS DOUBLE) AS dust,
         CAST(json_extract(air_json, '$.hourly.uv_index[' || pos || ']') AS DOUBLE) AS uv_index
  FROM arows_pos
),
joined AS (
  SELECT w.poll_id, w.station_id, w.polled_at, w.datetime, w.temperature_2m, w.relative_humidity_2m, w.dew_point_2m, w.apparent_temperature, w.precipitation, w.rain, w.snowfall, w.surface_pressure, w.cloud_cover, w.windspeed_10m, w.winddirection_10m, a.pm10, a.pm2_5, a.carbon_monoxide, a.nitrogen_dioxide, a.sulphur_dioxide, a.ozone, a.aerosol_optical_depth, a.dust, a.uv_index
  FROM wrows w JOIN arows a ON w.poll_id = a.poll_id AND w.datetime = a.datetime
  WHERE w.poll_id IN (SELECT poll_id FROM dec WHERE w_problem IS NULL AND a_problem IS NULL AND NOT http_bad)
),
arrivals AS (
  SELECT j.poll_id, j.polled_at, j.station_id, j.datetime, j.temperature_2m, j.relative_humidity_2m, j.dew_point_2m, j.apparent_temperature, j.precipitation, j.rain, j.snowfall, j.surface_pressure, j.cloud_cover, j.windspeed_10m, j.winddirection_10m, j.pm10, j.pm2_5, j.carbon_monoxide, j.nitrogen_dioxide, j.sulphur_dioxide, j.ozone, j.aerosol_optical_depth, j.dust, j.uv_index
  FROM joined j
  WHERE j.datetime = (SELECT max(k.datetime) FROM joined k WHERE k.poll_id = j.poll_id AND k.datetime <= k.polled_at)
)
