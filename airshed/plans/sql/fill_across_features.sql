SELECT station_id, datetime,
       coalesce(CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END, 0.0) AS temperature_2m,
       coalesce(CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END, 0.0) AS relative_humidity_2m,
       coalesce(CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END, CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END, 0.0) AS dew_point_2m,
       coalesce(CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END, CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END, CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END, 0.0) AS apparent_temperature,
       coalesce(CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END, CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END, CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END, CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END, 0.0) AS precipitation,
       coalesce(CASE WHEN isnan(rain) THEN NULL ELSE rain END, CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END, CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END, CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END, CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END, 0.0) AS rain,
       coalesce(CASE WHEN isnan(snowfall) THEN NULL ELSE snowfall END, CASE WHEN isnan(rain) THEN NULL ELSE rain END, CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END, CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END, CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END, CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END, 0.0) AS snowfall,
       coalesce(CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END, CASE WHEN isnan(snowfall) THEN NULL ELSE snowfall END, CASE WHEN isnan(rain) THEN NULL ELSE rain END, CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END, CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END, CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END, CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END, 0.0) AS surface_pressure,
       coalesce(CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END, CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END, CASE WHEN isnan(snowfall) THEN NULL ELSE snowfall END, CASE WHEN isnan(rain) THEN NULL ELSE rain END, CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END, CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END, CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END, CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END, 0.0) AS cloud_cover,
       coalesce(CASE WHEN isnan(windspeed_10m) THEN NULL ELSE windspeed_10m END, CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END, CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END, CASE WHEN isnan(snowfall) THEN NULL ELSE snowfall END, CASE WHEN isnan(rain) THEN NULL ELSE rain END, CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END, CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END, CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END, CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END, 0.0) AS windspeed_10m,
       coalesce(CASE WHEN isnan(winddirection_10m) THEN NULL ELSE winddirection_10m END, CASE WHEN isnan(windspeed_10m) THEN NULL ELSE windspeed_10m END, CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END, CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END, CASE WHEN isnan(snowfall) THEN NULL ELSE snowfall END, CASE WHEN isnan(rain) THEN NULL ELSE rain END, CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END, CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END, CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END, CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END, 0.0) AS winddirection_10m,
       coalesce(CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END, CASE WHEN isnan(winddirection_10m) THEN NULL ELSE winddirection_10m END, CASE WHEN isnan(windspeed_10m) THEN NULL ELSE windspeed_10m END, CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END, CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END, CASE WHEN isnan(snowfall) THEN NULL ELSE snowfall END, CASE WHEN isnan(rain) THEN NULL ELSE rain END, CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END, CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END, CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END, CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END, 0.0) AS pm10,
       coalesce(CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END, CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END, CASE WHEN isnan(winddirection_10m) THEN NULL ELSE winddirection_10m END, CASE WHEN isnan(windspeed_10m) THEN NULL ELSE windspeed_10m END, CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END, CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END, CASE WHEN isnan(snowfall) THEN NULL ELSE snowfall END, CASE WHEN isnan(rain) THEN NULL ELSE rain END, CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END, CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END, CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END, CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END, 0.0) AS pm2_5,
       coalesce(CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END, CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END, CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END, CASE WHEN isnan(winddirection_10m) THEN NULL ELSE winddirection_10m END, CASE WHEN isnan(windspeed_10m) THEN NULL ELSE windspeed_10m END, CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END, CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END, CASE WHEN isnan(snowfall) THEN NULL ELSE snowfall END, CASE WHEN isnan(rain) THEN NULL ELSE rain END, CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END, CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END, CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END, CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END, 0.0) AS carbon_monoxide,
       coalesce(CASE WHEN isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END, CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END, CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END, CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END, CASE WHEN isnan(winddirection_10m) THEN NULL ELSE winddirection_10m END, CASE WHEN isnan(windspeed_10m) THEN NULL ELSE windspeed_10m END, CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END, CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END, CASE WHEN isnan(snowfall) THEN NULL ELSE snowfall END, CASE WHEN isnan(rain) THEN NULL ELSE rain END, CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END, CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END, CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END, CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END, 0.0) AS nitrogen_dioxide,
       coalesce(CASE WHEN isnan(sulphur_dioxide) THEN NULL ELSE sulphur_dioxide END, CASE WHEN isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END, CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END, CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END, CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END, CASE WHEN isnan(winddirection_10m) THEN NULL ELSE winddirection_10m END, CASE WHEN isnan(windspeed_10m) THEN NULL ELSE windspeed_10m END, CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END, CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END, CASE WHEN isnan(snowfall) THEN NULL ELSE snowfall END, CASE WHEN isnan(rain) THEN NULL ELSE rain END, CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END, CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END, CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END, CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END, 0.0) AS sulphur_dioxide,
       coalesce(CASE WHEN isnan(ozone) THEN NULL ELSE ozone END, CASE WHEN isnan(sulphur_dioxide) THEN NULL ELSE sulphur_dioxide END, CASE WHEN isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END, CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END, CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END, CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END, CASE WHEN isnan(winddirection_10m) THEN NULL ELSE winddirection_10m END, CASE WHEN isnan(windspeed_10m) THEN NULL ELSE windspeed_10m END, CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END, CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END, CASE WHEN isnan(snowfall) THEN NULL ELSE snowfall END, CASE WHEN isnan(rain) THEN NULL ELSE rain END, CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END, CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END, CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END, CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END, 0.0) AS ozone,
       coalesce(CASE WHEN isnan(aerosol_optical_depth) THEN NULL ELSE aerosol_optical_depth END, CASE WHEN isnan(ozone) THEN NULL ELSE ozone END, CASE WHEN isnan(sulphur_dioxide) THEN NULL ELSE sulphur_dioxide END, CASE WHEN isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END, CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END, CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END, CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END, CASE WHEN isnan(winddirection_10m) THEN NULL ELSE winddirection_10m END, CASE WHEN isnan(windspeed_10m) THEN NULL ELSE windspeed_10m END, CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END, CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END, CASE WHEN isnan(snowfall) THEN NULL ELSE snowfall END, CASE WHEN isnan(rain) THEN NULL ELSE rain END, CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END, CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END, CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END, CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END, 0.0) AS aerosol_optical_depth,
       coalesce(CASE WHEN isnan(dust) THEN NULL ELSE dust END, CASE WHEN isnan(aerosol_optical_depth) THEN NULL ELSE aerosol_optical_depth END, CASE WHEN isnan(ozone) THEN NULL ELSE ozone END, CASE WHEN isnan(sulphur_dioxide) THEN NULL ELSE sulphur_dioxide END, CASE WHEN isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END, CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END, CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END, CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END, CASE WHEN isnan(winddirection_10m) THEN NULL ELSE winddirection_10m END, CASE WHEN isnan(windspeed_10m) THEN NULL ELSE windspeed_10m END, CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END, CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END, CASE WHEN isnan(snowfall) THEN NULL ELSE snowfall END, CASE WHEN isnan(rain) THEN NULL ELSE rain END, CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END, CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END, CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END, CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END, 0.0) AS dust,
       coalesce(CASE WHEN isnan(uv_index) THEN NULL ELSE uv_index END, CASE WHEN isnan(dust) THEN NULL ELSE dust END, CASE WHEN isnan(aerosol_optical_depth) THEN NULL ELSE aerosol_optical_depth END, CASE WHEN isnan(ozone) THEN NULL ELSE ozone END, CASE WHEN isnan(sulphur_dioxide) THEN NULL ELSE sulphur_dioxide END, CASE WHEN isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END, CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END, CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END, CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END, CASE WHEN isnan(winddirection_10m) THEN NULL ELSE winddirection_10m END, CASE WHEN isnan(windspeed_10m) THEN NULL ELSE windspeed_10m END, CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END, CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END, CASE WHEN isnan(snowfall) THEN NULL ELSE snowfall END, CASE WHEN isnan(rain) THEN NULL ELSE rain END, CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END, CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END, CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END, CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END, 0.0) AS uv_index
FROM readings
