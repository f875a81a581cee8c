SELECT station_id,
       datetime,
       coalesce(CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END, avg(CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END) OVER (PARTITION BY station_id)) AS pm10,
       coalesce(CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END, avg(CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END) OVER (PARTITION BY station_id)) AS pm2_5,
       coalesce(CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END, avg(CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END) OVER (PARTITION BY station_id)) AS carbon_monoxide,
       coalesce(CASE WHEN isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END, avg(CASE WHEN isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END) OVER (PARTITION BY station_id)) AS nitrogen_dioxide,
       coalesce(CASE WHEN isnan(sulphur_dioxide) THEN NULL ELSE sulphur_dioxide END, avg(CASE WHEN isnan(sulphur_dioxide) THEN NULL ELSE sulphur_dioxide END) OVER (PARTITION BY station_id)) AS sulphur_dioxide,
       coalesce(CASE WHEN isnan(ozone) THEN NULL ELSE ozone END, avg(CASE WHEN isnan(ozone) THEN NULL ELSE ozone END) OVER (PARTITION BY station_id)) AS ozone,
       weather,
       temperature_2m,
       relative_humidity_2m,
       windspeed_10m,
       surface_pressure
FROM conditions
