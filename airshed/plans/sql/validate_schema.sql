WITH c AS (
SELECT 'datetime' AS "column", count(*) AS rows, count(*) FILTER (WHERE (datetime IS NULL OR trim(datetime) = '' OR lower(trim(datetime)) = 'nan')) AS missing, count(*) FILTER (WHERE NOT (datetime IS NULL OR trim(datetime) = '' OR lower(trim(datetime)) = 'nan') AND NOT coalesce(TRY_CAST(replace(regexp_replace(trim(datetime), '\+00:00$', ''), 'T', ' ') AS TIMESTAMP) IS NOT NULL AND regexp_full_match(trim(datetime), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?(\+00:00)?'), false)) AS bad FROM history_csv
  UNION ALL SELECT 'temperature_2m' AS "column", count(*) AS rows, count(*) FILTER (WHERE (temperature_2m IS NULL OR trim(temperature_2m) = '' OR lower(trim(temperature_2m)) = 'nan')) AS missing, count(*) FILTER (WHERE NOT (temperature_2m IS NULL OR trim(temperature_2m) = '' OR lower(trim(temperature_2m)) = 'nan') AND NOT coalesce(regexp_full_match(trim(temperature_2m), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false)) AS bad FROM history_csv
  UNION ALL SELECT 'relative_humidity_2m' AS "column", count(*) AS rows, count(*) FILTER (WHERE (relative_humidity_2m IS NULL OR trim(relative_humidity_2m) = '' OR lower(trim(relative_humidity_2m)) = 'nan')) AS missing, count(*) FILTER (WHERE NOT (relative_humidity_2m IS NULL OR trim(relative_humidity_2m) = '' OR lower(trim(relative_humidity_2m)) = 'nan') AND NOT coalesce(regexp_full_match(trim(relative_humidity_2m), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false)) AS bad FROM history_csv
  UNION ALL SELECT 'dew_point_2m' AS "column", count(*) AS rows, count(*) FILTER (WHERE (dew_point_2m IS NULL OR trim(dew_point_2m) = '' OR lower(trim(dew_point_2m)) = 'nan')) AS missing, count(*) FILTER (WHERE NOT (dew_point_2m IS NULL OR trim(dew_point_2m) = '' OR lower(trim(dew_point_2m)) = 'nan') AND NOT coalesce(regexp_full_match(trim(dew_point_2m), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false)) AS bad FROM history_csv
  UNION ALL SELECT 'apparent_temperature' AS "column", count(*) AS rows, count(*) FILTER (WHERE (apparent_temperature IS NULL OR trim(apparent_temperature) = '' OR lower(trim(apparent_temperature)) = 'nan')) AS missing, count(*) FILTER (WHERE NOT (apparent_temperature IS NULL OR trim(apparent_temperature) = '' OR lower(trim(apparent_temperature)) = 'nan') AND NOT coalesce(regexp_full_match(trim(apparent_temperature), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false)) AS bad FROM history_csv
  UNION ALL SELECT 'precipitation' AS "column", count(*) AS rows, count(*) FILTER (WHERE (precipitation IS NULL OR trim(precipitation) = '' OR lower(trim(precipitation)) = 'nan')) AS missing, count(*) FILTER (WHERE NOT (precipitation IS NULL OR trim(precipitation) = '' OR lower(trim(precipitation)) = 'nan') AND NOT coalesce(regexp_full_match(trim(precipitation), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false)) AS bad FROM history_csv
  UNION ALL SELECT 'rain' AS "column", count(*) AS rows, count(*) FILTER (WHERE (rain IS NULL OR trim(rain) = '' OR lower(trim(rain)) = 'nan')) AS missing, count(*) FILTER (WHERE NOT (rain IS NULL OR trim(rain) = '' OR lower(trim(rain)) = 'nan') AND NOT coalesce(regexp_full_match(trim(rain), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false)) AS bad FROM history_csv
  UNION ALL SELECT 'snowfall' AS "column", count(*) AS rows, count(*) FILTER (WHERE (snowfall IS NULL OR trim(snowfall) = '' OR lower(trim(snowfall)) = 'nan')) AS missing, count(*) FILTER (WHERE NOT (snowfall IS NULL OR trim(snowfall) = '' OR lower(trim(snowfall)) = 'nan') AND NOT coalesce(regexp_full_match(trim(snowfall), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false)) AS bad FROM history_csv
  UNION ALL SELECT 'surface_pressure' AS "column", count(*) AS rows, count(*) FILTER (WHERE (surface_pressure IS NULL OR trim(surface_pressure) = '' OR lower(trim(surface_pressure)) = 'nan')) AS missing, count(*) FILTER (WHERE NOT (surface_pressure IS NULL OR trim(surface_pressure) = '' OR lower(trim(surface_pressure)) = 'nan') AND NOT coalesce(regexp_full_match(trim(surface_pressure), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false)) AS bad FROM history_csv
  UNION ALL SELECT 'cloud_cover' AS "column", count(*) AS rows, count(*) FILTER (WHERE (cloud_cover IS NULL OR trim(cloud_cover) = '' OR lower(trim(cloud_cover)) = 'nan')) AS missing, count(*) FILTER (WHERE NOT (cloud_cover IS NULL OR trim(cloud_cover) = '' OR lower(trim(cloud_cover)) = 'nan') AND NOT coalesce(regexp_full_match(trim(cloud_cover), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false)) AS bad FROM history_csv
  UNION ALL SELECT 'windspeed_10m' AS "column", count(*) AS rows, count(*) FILTER (WHERE (windspeed_10m IS NULL OR trim(windspeed_10m) = '' OR lower(trim(windspeed_10m)) = 'nan')) AS missing, count(*) FILTER (WHERE NOT (windspeed_10m IS NULL OR trim(windspeed_10m) = '' OR lower(trim(windspeed_10m)) = 'nan') AND NOT coalesce(regexp_full_match(trim(windspeed_10m), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false)) AS bad FROM history_csv
  UNION ALL SELECT 'winddirection_10m' AS "column", count(*) AS rows, count(*) FILTER (WHERE (winddirection_10m IS NULL OR trim(winddirection_10m) = '' OR lower(trim(winddirection_10m)) = 'nan')) AS missing, count(*) FILTER (WHERE NOT (winddirection_10m IS NULL OR trim(winddirection_10m) = '' OR lower(trim(winddirection_10m)) = 'nan') AND NOT coalesce(regexp_full_match(trim(winddirection_10m), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false)) AS bad FROM history_csv
  UNION ALL SELECT 'pm10' AS "column", count(*) AS rows, count(*) FILTER (WHERE (pm10 IS NULL OR trim(pm10) = '' OR lower(trim(pm10)) = 'nan')) AS missing, count(*) FILTER (WHERE NOT (pm10 IS NULL OR trim(pm10) = '' OR lower(trim(pm10)) = 'nan') AND NOT coalesce(regexp_full_match(trim(pm10), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false)) AS bad FROM history_csv
  UNION ALL SELECT 'pm2_5' AS "column", count(*) AS rows, count(*) FILTER (WHERE (pm2_5 IS NULL OR trim(pm2_5) = '' OR lower(trim(pm2_5)) = 'nan')) AS missing, count(*) FILTER (WHERE NOT (pm2_5 IS NULL OR trim(pm2_5) = '' OR lower(trim(pm2_5)) = 'nan') AND NOT coalesce(regexp_full_match(trim(pm2_5), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false)) AS bad FROM history_csv
  UNION ALL SELECT 'carbon_monoxide' AS "column", count(*) AS rows, count(*) FILTER (WHERE (carbon_monoxide IS NULL OR trim(carbon_monoxide) = '' OR lower(trim(carbon_monoxide)) = 'nan')) AS missing, count(*) FILTER (WHERE NOT (carbon_monoxide IS NULL OR trim(carbon_monoxide) = '' OR lower(trim(carbon_monoxide)) = 'nan') AND NOT coalesce(regexp_full_match(trim(carbon_monoxide), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false)) AS bad FROM history_csv
  UNION ALL SELECT 'nitrogen_dioxide' AS "column", count(*) AS rows, count(*) FILTER (WHERE (nitrogen_dioxide IS NULL OR trim(nitrogen_dioxide) = '' OR lower(trim(nitrogen_dioxide)) = 'nan')) AS missing, count(*) FILTER (WHERE NOT (nitrogen_dioxide IS NULL OR trim(nitrogen_dioxide) = '' OR lower(trim(nitrogen_dioxide)) = 'nan') AND NOT coalesce(regexp_full_match(trim(nitrogen_dioxide), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false)) AS bad FROM history_csv
  UNION ALL SELECT 'sulphur_dioxide' AS "column", count(*) AS rows, count(*) FILTER (WHERE (sulphur_dioxide IS NULL OR trim(sulphur_dioxide) = '' OR lower(trim(sulphur_dioxide)) = 'nan')) AS missing, count(*) FILTER (WHERE NOT (sulphur_dioxide IS NULL OR trim(sulphur_dioxide) = '' OR lower(trim(sulphur_dioxide)) = 'nan') AND NOT coalesce(regexp_full_match(trim(sulphur_dioxide), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false)) AS bad FROM history_csv
  UNION ALL SELECT 'ozone' AS "column", count(*) AS rows, count(*) FILTER (WHERE (ozone IS NULL OR trim(ozone) = '' OR lower(trim(ozone)) = 'nan')) AS missing, count(*) FILTER (WHERE NOT (ozone IS NULL OR trim(ozone) = '' OR lower(trim(ozone)) = 'nan') AND NOT coalesce(regexp_full_match(trim(ozone), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false)) AS bad FROM history_csv
  UNION ALL SELECT 'aerosol_optical_depth' AS "column", count(*) AS rows, count(*) FILTER (WHERE (aerosol_optical_depth IS NULL OR trim(aerosol_optical_depth) = '' OR lower(trim(aerosol_optical_depth)) = 'nan')) AS missing, count(*) FILTER (WHERE NOT (aerosol_optical_depth IS NULL OR trim(aerosol_optical_depth) = '' OR lower(trim(aerosol_optical_depth)) = 'nan') AND NOT coalesce(regexp_full_match(trim(aerosol_optical_depth), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false)) AS bad FROM history_csv
  UNION ALL SELECT 'dust' AS "column", count(*) AS rows, count(*) FILTER (WHERE (dust IS NULL OR trim(dust) = '' OR lower(trim(dust)) = 'nan')) AS missing, count(*) FILTER (WHERE NOT (dust IS NULL OR trim(dust) = '' OR lower(trim(dust)) = 'nan') AND NOT coalesce(regexp_full_match(trim(dust), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false)) AS bad FROM history_csv
  UNION ALL SELECT 'uv_index' AS "column", count(*) AS rows, count(*) FILTER (WHERE (uv_index IS NULL OR trim(uv_index) = '' OR lower(trim(uv_index)) = 'nan')) AS missing, count(*) FILTER (WHERE NOT (uv_index IS NULL OR trim(uv_index) = '' OR lower(trim(uv_index)) = 'nan') AND NOT coalesce(regexp_full_match(trim(uv_index), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false)) AS bad FROM history_csv
)
SELECT "column", rows, missing, bad, rows - missing - bad AS ok, bad = 0 AS valid FROM c
