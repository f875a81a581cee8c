SELECT station_id,
       datetime,
       coalesce(CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END, last_value(CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS pm10,
       coalesce(CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END, last_value(CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS pm2_5,
       coalesce(CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END, last_value(CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS carbon_monoxide,
       coalesce(CASE WHEN isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END, last_value(CASE WHEN isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS nitrogen_dioxide,
       coalesce(CASE WHEN isnan(sulphur_dioxide) THEN NULL ELSE sulphur_dioxide END, last_value(CASE WHEN isnan(sulphur_dioxide) THEN NULL ELSE sulphur_dioxide END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS sulphur_dioxide,
       coalesce(CASE WHEN isnan(ozone) THEN NULL ELSE ozone END, last_value(CASE WHEN isnan(ozone) THEN NULL ELSE ozone END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS ozone,
       coalesce(weather, last_value(weather IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS weather,
       coalesce(CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END, last_value(CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS temperature_2m,
       coalesce(CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END, last_value(CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS relative_humidity_2m,
       coalesce(CASE WHEN isnan(windspeed_10m) THEN NULL ELSE windspeed_10m END, last_value(CASE WHEN isnan(windspeed_10m) THEN NULL ELSE windspeed_10m END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS windspeed_10m,
       coalesce(CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END, last_value(CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS surface_pressure
FROM conditions
