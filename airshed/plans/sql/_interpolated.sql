-- @include resampled
, ip AS (
  SELECT *, datediff('hour', TIMESTAMP '1970-01-01', datetime) AS hh,
         last_value(CASE WHEN temperature_2m IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wa AS pt_temperature_2m,
         last_value(temperature_2m IGNORE NULLS) OVER wa AS pv_temperature_2m,
         first_value(CASE WHEN temperature_2m IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wd AS nt_temperature_2m,
         first_value(temperature_2m IGNORE NULLS) OVER wd AS nv_temperature_2m,
         last_value(CASE WHEN relative_humidity_2m IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wa AS pt_relative_humidity_2m,
         last_value(relative_humidity_2m IGNORE NULLS) OVER wa AS pv_relative_humidity_2m,
         first_value(CASE WHEN relative_humidity_2m IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wd AS nt_relative_humidity_2m,
         first_value(relative_humidity_2m IGNORE NULLS) OVER wd AS nv_relative_humidity_2m,
         last_value(CASE WHEN dew_point_2m IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wa AS pt_dew_point_2m,
         last_value(dew_point_2m IGNORE NULLS) OVER wa AS pv_dew_point_2m,
         first_value(CASE WHEN dew_point_2m IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wd AS nt_dew_point_2m,
         first_value(dew_point_2m IGNORE NULLS) OVER wd AS nv_dew_point_2m,
         last_value(CASE WHEN apparent_temperature IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wa AS pt_apparent_temperature,
         last_value(apparent_temperature IGNORE NULLS) OVER wa AS pv_apparent_temperature,
         first_value(CASE WHEN apparent_temperature IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wd AS nt_apparent_temperature,
         first_value(apparent_temperature IGNORE NULLS) OVER wd AS nv_apparent_temperature,
         last_value(CASE WHEN precipitation IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wa AS pt_precipitation,
         last_value(precipitation IGNORE NULLS) OVER wa AS pv_precipitation,
         first_value(CASE WHEN precipitation IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wd AS nt_precipitation,
         first_value(precipitation IGNORE NULLS) OVER wd AS nv_precipitation,
         last_value(CASE WHEN rain IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wa AS pt_rain,
         last_value(rain IGNORE NULLS) OVER wa AS pv_rain,
         first_value(CASE WHEN rain IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wd AS nt_rain,
         first_value(rain IGNORE NULLS) OVER wd AS nv_rain,
         last_value(CASE WHEN snowfall IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wa AS pt_snowfall,
         last_value(snowfall IGNORE NULLS) OVER wa AS pv_snowfall,
         first_value(CASE WHEN snowfall IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wd AS nt_snowfall,
         first_value(snowfall IGNORE NULLS) OVER wd AS nv_snowfall,
         last_value(CASE WHEN surface_pressure IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wa AS pt_surface_pressure,
         last_value(surface_pressure IGNORE NULLS) OVER wa AS pv_surface_pressure,
         first_value(CASE WHEN surface_pressure IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wd AS nt_surface_pressure,
         first_value(surface_pressure IGNORE NULLS) OVER wd AS nv_surface_pressure,
         last_value(CASE WHEN cloud_cover IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wa AS pt_cloud_cover,
         last_value(cloud_cover IGNORE NULLS) OVER wa AS pv_cloud_cover,
         first_value(CASE WHEN cloud_cover IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wd AS nt_cloud_cover,
         first_value(cloud_cover IGNORE NULLS) OVER wd AS nv_cloud_cover,
         last_value(CASE WHEN windspeed_10m IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wa AS pt_windspeed_10m,
         last_value(windspeed_10m IGNORE NULLS) OVER wa AS pv_windspeed_10m,
         first_value(CASE WHEN windspeed_10m IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wd AS nt_windspeed_10m,
         first_value(windspeed_10m IGNORE NULLS) OVER wd AS nv_windspeed_10m,
         last_value(CASE WHEN winddirection_10m IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wa AS pt_winddirection_10m,
         last_value(winddirection_10m IGNORE NULLS) OVER wa AS pv_winddirection_10m,
         first_value(CASE WHEN winddirection_10m IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wd AS nt_winddirection_10m,
         first_value(winddirection_10m IGNORE NULLS) OVER wd AS nv_winddirection_10m,
         last_value(CASE WHEN pm10 IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wa AS pt_pm10,
         last_value(pm10 IGNORE NULLS) OVER wa AS pv_pm10,
         first_value(CASE WHEN pm10 IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wd AS nt_pm10,
         first_value(pm10 IGNORE NULLS) OVER wd AS nv_pm10,
         last_value(CASE WHEN pm2_5 IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wa AS pt_pm2_5,
         last_value(pm2_5 IGNORE NULLS) OVER wa AS pv_pm2_5,
         first_value(CASE WHEN pm2_5 IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wd AS nt_pm2_5,
         first_value(pm2_5 IGNORE NULLS) OVER wd AS nv_pm2_5,
         last_value(CASE WHEN carbon_monoxide IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wa AS pt_carbon_monoxide,
         last_value(carbon_monoxide IGNORE NULLS) OVER wa AS pv_carbon_monoxide,
         first_value(CASE WHEN carbon_monoxide IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wd AS nt_carbon_monoxide,
         first_value(carbon_monoxide IGNORE NULLS) OVER wd AS nv_carbon_monoxide,
         last_value(CASE WHEN nitrogen_dioxide IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wa AS pt_nitrogen_dioxide,
         last_value(nitrogen_dioxide IGNORE NULLS) OVER wa AS pv_nitrogen_dioxide,
         first_value(CASE WHEN nitrogen_dioxide IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wd AS nt_nitrogen_dioxide,
         first_value(nitrogen_dioxide IGNORE NULLS) OVER wd AS nv_nitrogen_dioxide,
         last_value(CASE WHEN sulphur_dioxide IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wa AS pt_sulphur_dioxide,
         last_value(sulphur_dioxide IGNORE NULLS) OVER wa AS pv_sulphur_dioxide,
         first_value(CASE WHEN sulphur_dioxide IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wd AS nt_sulphur_dioxide,
         first_value(sulphur_dioxide IGNORE NULLS) OVER wd AS nv_sulphur_dioxide,
         last_value(CASE WHEN ozone IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wa AS pt_ozone,
         last_value(ozone IGNORE NULLS) OVER wa AS pv_ozone,
         first_value(CASE WHEN ozone IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wd AS nt_ozone,
         first_value(ozone IGNORE NULLS) OVER wd AS nv_ozone,
         last_value(CASE WHEN aerosol_optical_depth IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wa AS pt_aerosol_optical_depth,
         last_value(aerosol_optical_depth IGNORE NULLS) OVER wa AS pv_aerosol_optical_depth,
         first_value(CASE WHEN aerosol_optical_depth IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wd AS nt_aerosol_optical_depth,
         first_value(aerosol_optical_depth IGNORE NULLS) OVER wd AS nv_aerosol_optical_depth,
         last_value(CASE WHEN dust IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wa AS pt_dust,
         last_value(dust IGNORE NULLS) OVER wa AS pv_dust,
         first_value(CASE WHEN dust IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wd AS nt_dust,
         first_value(dust IGNORE NULLS) OVER wd AS nv_dust,
         last_value(CASE WHEN uv_index IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wa AS pt_uv_index,
         last_value(uv_index IGNORE NULLS) OVER wa AS pv_uv_index,
         first_value(CASE WHEN uv_index IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wd AS nt_uv_index,
         first_value(uv_index IGNORE NULLS) OVER wd AS nv_uv_index
  FROM resampled
  WINDOW wa AS (PARTITION BY station_id ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wd AS (PARTITION BY station_id ORDER BY datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
interpolated AS (
  SELECT station_id, datetime,
         CASE WHEN temperature_2m IS NOT NULL THEN temperature_2m
              WHEN pv_temperature_2m IS NOT NULL AND nv_temperature_2m IS NOT NULL THEN pv_temperature_2m + (nv_temperature_2m - pv_temperature_2m) * (CAST(hh - pt_temperature_2m AS DOUBLE) / CAST(nt_temperature_2m - pt_temperature_2m AS DOUBLE))
              WHEN pv_temperature_2m IS NOT NULL THEN pv_temperature_2m END AS temperature_2m,
         CASE WHEN relative_humidity_2m IS NOT NULL THEN relative_humidity_2m
              WHEN pv_relative_humidity_2m IS NOT NULL AND nv_relative_humidity_2m IS NOT NULL THEN pv_relative_humidity_2m + (nv_relative_humidity_2m - pv_relative_humidity_2m) * (CAST(hh - pt_relative_humidity_2m AS DOUBLE) / CAST(nt_relative_humidity_2m - pt_relative_humidity_2m AS DOUBLE))
              WHEN pv_relative_humidity_2m IS NOT NULL THEN pv_relative_humidity_2m END AS relative_humidity_2m,
         CASE WHEN dew_point_2m IS NOT NULL THEN dew_point_2m
              WHEN pv_dew_point_2m IS NOT NULL AND nv_dew_point_2m IS NOT NULL THEN pv_dew_point_2m + (nv_dew_point_2m - pv_dew_point_2m) * (CAST(hh - pt_dew_point_2m AS DOUBLE) / CAST(nt_dew_point_2m - pt_dew_point_2m AS DOUBLE))
              WHEN pv_dew_point_2m IS NOT NULL THEN pv_dew_point_2m END AS dew_point_2m,
         CASE WHEN apparent_temperature IS NOT NULL THEN apparent_temperature
              WHEN pv_apparent_temperature IS NOT NULL AND nv_apparent_temperature IS NOT NULL THEN pv_apparent_temperature + (nv_apparent_temperature - pv_apparent_temperature) * (CAST(hh - pt_apparent_temperature AS DOUBLE) / CAST(nt_apparent_temperature - pt_apparent_temperature AS DOUBLE))
              WHEN pv_apparent_temperature IS NOT NULL THEN pv_apparent_temperature END AS apparent_temperature,
         CASE WHEN precipitation IS NOT NULL THEN precipitation
              WHEN pv_precipitation IS NOT NULL AND nv_precipitation IS NOT NULL THEN pv_precipitation + (nv_precipitation - pv_precipitation) * (CAST(hh - pt_precipitation AS DOUBLE) / CAST(nt_precipitation - pt_precipitation AS DOUBLE))
              WHEN pv_precipitation IS NOT NULL THEN pv_precipitation END AS precipitation,
         CASE WHEN rain IS NOT NULL THEN rain
              WHEN pv_rain IS NOT NULL AND nv_rain IS NOT NULL THEN pv_rain + (nv_rain - pv_rain) * (CAST(hh - pt_rain AS DOUBLE) / CAST(nt_rain - pt_rain AS DOUBLE))
              WHEN pv_rain IS NOT NULL THEN pv_rain END AS rain,
         CASE WHEN snowfall IS NOT NULL THEN snowfall
              WHEN pv_snowfall IS NOT NULL AND nv_snowfall IS NOT NULL THEN pv_snowfall + (nv_snowfall - pv_snowfall) * (CAST(hh - pt_snowfall AS DOUBLE) / CAST(nt_snowfall - pt_snowfall AS DOUBLE))
              WHEN pv_snowfall IS NOT NULL THEN pv_snowfall END AS snowfall,
         CASE WHEN surface_pressure IS NOT NULL THEN surface_pressure
              WHEN pv_surface_pressure IS NOT NULL AND nv_surface_pressure IS NOT NULL THEN pv_surface_pressure + (nv_surface_pressure - pv_surface_pressure) * (CAST(hh - pt_surface_pressure AS DOUBLE) / CAST(nt_surface_pressure - pt_surface_pressure AS DOUBLE))
              WHEN pv_surface_pressure IS NOT NULL THEN pv_surface_pressure END AS surface_pressure,
         CASE WHEN cloud_cover IS NOT NULL THEN cloud_cover
              WHEN pv_cloud_cover IS NOT NULL AND nv_cloud_cover IS NOT NULL THEN pv_cloud_cover + (nv_cloud_cover - pv_cloud_cover) * (CAST(hh - pt_cloud_cover AS DOUBLE) / CAST(nt_cloud_cover - pt_cloud_cover AS DOUBLE))
              WHEN pv_cloud_cover IS NOT NULL THEN pv_cloud_cover END AS cloud_cover,
         CASE WHEN windspeed_10m IS NOT NULL THEN windspeed_10m
              WHEN pv_windspeed_10m IS NOT NULL AND nv_windspeed_10m IS NOT NULL THEN pv_windspeed_10m + (nv_windspeed_10m - pv_windspeed_10m) * (CAST(hh - pt_windspeed_10m AS DOUBLE) / CAST(nt_windspeed_10m - pt_windspeed_10m AS DOUBLE))
              WHEN pv_windspeed_10m IS NOT NULL THEN pv_windspeed_10m END AS windspeed_10m,
         CASE WHEN winddirection_10m IS NOT NULL THEN winddirection_10m
              WHEN pv_winddirection_10m IS NOT NULL AND nv_winddirection_10m IS NOT NULL THEN pv_winddirection_10m + (nv_winddirection_10m - pv_winddirection_10m) * (CAST(hh - pt_winddirection_10m AS DOUBLE) / CAST(nt_winddirection_10m - pt_winddirection_10m AS DOUBLE))
              WHEN pv_winddirection_10m IS NOT NULL THEN pv_winddirection_10m END AS winddirection_10m,
         CASE WHEN pm10 IS NOT NULL THEN pm10
              WHEN pv_pm10 IS NOT NULL AND nv_pm10 IS NOT NULL THEN pv_pm10 + (nv_pm10 - pv_pm10) * (CAST(hh - pt_pm10 AS DOUBLE) / CAST(nt_pm10 - pt_pm10 AS DOUBLE))
              WHEN pv_pm10 IS NOT NULL THEN pv_pm10 END AS pm10,
         CASE WHEN pm2_5 IS NOT NULL THEN pm2_5
              WHEN pv_pm2_5 IS NOT NULL AND nv_pm2_5 IS NOT NULL THEN pv_pm2_5 + (nv_pm2_5 - pv_pm2_5) * (CAST(hh - pt_pm2_5 AS DOUBLE) / CAST(nt_pm2_5 - pt_pm2_5 AS DOUBLE))
              WHEN pv_pm2_5 IS NOT NULL THEN pv_pm2_5 END AS pm2_5,
         CASE WHEN carbon_monoxide IS NOT NULL THEN carbon_monoxide
              WHEN pv_carbon_monoxide IS NOT NULL AND nv_carbon_monoxide IS NOT NULL THEN pv_carbon_monoxide + (nv_carbon_monoxide - pv_carbon_monoxide) * (CAST(hh - pt_carbon_monoxide AS DOUBLE) / CAST(nt_carbon_monoxide - pt_carbon_monoxide AS DOUBLE))
              WHEN pv_carbon_monoxide IS NOT NULL THEN pv_carbon_monoxide END AS carbon_monoxide,
         CASE WHEN nitrogen_dioxide IS NOT NULL THEN nitrogen_dioxide
              WHEN pv_nitrogen_dioxide IS NOT NULL AND nv_nitrogen_dioxide IS NOT NULL THEN pv_nitrogen_dioxide + (nv_nitrogen_dioxide - pv_nitrogen_dioxide) * (CAST(hh - pt_nitrogen_dioxide AS DOUBLE) / CAST(nt_nitrogen_dioxide - pt_nitrogen_dioxide AS DOUBLE))
              WHEN pv_nitrogen_dioxide IS NOT NULL THEN pv_nitrogen_dioxide END AS nitrogen_dioxide,
         CASE WHEN sulphur_dioxide IS NOT NULL THEN sulphur_dioxide
              WHEN pv_sulphur_dioxide IS NOT NULL AND nv_sulphur_dioxide IS NOT NULL THEN pv_sulphur_dioxide + (nv_sulphur_dioxide - pv_sulphur_dioxide) * (CAST(hh - pt_sulphur_dioxide AS DOUBLE) / CAST(nt_sulphur_dioxide - pt_sulphur_dioxide AS DOUBLE))
              WHEN pv_sulphur_dioxide IS NOT NULL THEN pv_sulphur_dioxide END AS sulphur_dioxide,
         CASE WHEN ozone IS NOT NULL THEN ozone
              WHEN pv_ozone IS NOT NULL AND nv_ozone IS NOT NULL THEN pv_ozone + (nv_ozone - pv_ozone) * (CAST(hh - pt_ozone AS DOUBLE) / CAST(nt_ozone - pt_ozone AS DOUBLE))
              WHEN pv_ozone IS NOT NULL THEN pv_ozone END AS ozone,
         CASE WHEN aerosol_optical_depth IS NOT NULL THEN aerosol_optical_depth
              WHEN pv_aerosol_optical_depth IS NOT NULL AND nv_aerosol_optical_depth IS NOT NULL THEN pv_aerosol_optical_depth + (nv_aerosol_optical_depth - pv_aerosol_optical_depth) * (CAST(hh - pt_aerosol_optical_depth AS DOUBLE) / CAST(nt_aerosol_optical_depth - pt_aerosol_optical_depth AS DOUBLE))
              WHEN pv_aerosol_optical_depth IS NOT NULL THEN pv_aerosol_optical_depth END AS aerosol_optical_depth,
         CASE WHEN dust IS NOT NULL THEN dust
              WHEN pv_dust IS NOT NULL AND nv_dust IS NOT NULL THEN pv_dust + (nv_dust - pv_dust) * (CAST(hh - pt_dust AS DOUBLE) / CAST(nt_dust - pt_dust AS DOUBLE))
              WHEN pv_dust IS NOT NULL THEN pv_dust END AS dust,
         CASE WHEN uv_index IS NOT NULL THEN uv_index
              WHEN pv_uv_index IS NOT NULL AND nv_uv_index IS NOT NULL THEN pv_uv_index + (nv_uv_index - pv_uv_index) * (CAST(hh - pt_uv_index AS DOUBLE) / CAST(nt_uv_index - pt_uv_index AS DOUBLE))
              WHEN pv_uv_index IS NOT NULL THEN pv_uv_index END AS uv_index
  FROM ip
)
