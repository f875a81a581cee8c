coerced AS (
  SELECT lower(trim(station_id)) AS station_id,
         CASE WHEN regexp_full_match(trim(datetime), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?(\+00:00)?')
              THEN TRY_CAST(replace(regexp_replace(trim(datetime), '\+00:00$', ''), 'T', ' ') AS TIMESTAMP) END AS datetime,
         CASE WHEN regexp_full_match(trim(temperature_2m), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(temperature_2m) AS DOUBLE) END AS temperature_2m,
         CASE WHEN regexp_full_match(trim(relative_humidity_2m), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(relative_humidity_2m) AS DOUBLE) END AS relative_humidity_2m,
         CASE WHEN regexp_full_match(trim(dew_point_2m), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(dew_point_2m) AS DOUBLE) END AS dew_point_2m,
         CASE WHEN regexp_full_match(trim(apparent_temperature), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(apparent_temperature) AS DOUBLE) END AS apparent_temperature,
         CASE WHEN regexp_full_match(trim(precipitation), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(precipitation) AS DOUBLE) END AS precipitation,
         CASE WHEN regexp_full_match(trim(rain), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(rain) AS DOUBLE) END AS rain,
         CASE WHEN regexp_full_match(trim(snowfall), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(snowfall) AS DOUBLE) END AS snowfall,
         CASE WHEN regexp_full_match(trim(surface_pressure), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(surface_pressure) AS DOUBLE) END AS surface_pressure,
         CASE WHEN regexp_full_match(trim(cloud_cover), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(cloud_cover) AS DOUBLE) END AS cloud_cover,
         CASE WHEN regexp_full_match(trim(windspeed_10m), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(windspeed_10m) AS DOUBLE) END AS windspeed_10m,
         CASE WHEN regexp_full_match(trim(winddirection_10m), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(winddirection_10m) AS DOUBLE) END AS winddirection_10m,
         CASE WHEN regexp_full_match(trim(pm10), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(pm10) AS DOUBLE) END AS pm10,
         CASE WHEN regexp_full_match(trim(pm2_5), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(pm2_5) AS DOUBLE) END AS pm2_5,
         CASE WHEN regexp_full_match(trim(carbon_monoxide), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(carbon_monoxide) AS DOUBLE) END AS carbon_monoxide,
         CASE WHEN regexp_full_match(trim(nitrogen_dioxide), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(nitrogen_dioxide) AS DOUBLE) END AS nitrogen_dioxide,
         CASE WHEN regexp_full_match(trim(sulphur_dioxide), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(sulphur_dioxide) AS DOUBLE) END AS sulphur_dioxide,
         CASE WHEN regexp_full_match(trim(ozone), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(ozone) AS DOUBLE) END AS ozone,
         CASE WHEN regexp_full_match(trim(aerosol_optical_depth), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(aerosol_optical_depth) AS DOUBLE) END AS aerosol_optical_depth,
         CASE WHEN regexp_full_match(trim(dust), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(dust) AS DOUBLE) END AS dust,
         CASE WHEN regexp_full_match(trim(uv_index), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(uv_index) AS DOUBLE) END AS uv_index
  FROM history_csv
)
