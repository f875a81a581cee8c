imputed AS (
  SELECT station_id, datetime, coalesce(CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END, avg(CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END) OVER (PARTITION BY station_id)) AS pm10, coalesce(CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END, avg(CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END) OVER (PARTITION BY station_id)) AS pm2_5, coalesce(CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END, avg(CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END) OVER (PARTITION BY station_id)) AS carbon_monoxide, coalesce(CASE WHEN isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END, avg(CASE WHEN isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END) OVER (PARTITION BY station_id)) AS nitrogen_dioxide, coalesce(CASE WHEN isnan(sulphur_dioxide) THEN NULL ELSE sulphur_dioxide END, avg(CASE WHEN isnan(sulphur_dioxide) THEN NULL ELSE sulphur_dioxide END) OVER (PARTITION BY station_id)) AS sulphur_dioxide, coalesce(CASE WHEN isnan(ozone) THEN NULL ELSE ozone END, avg(CASE WHEN isnan(ozone) THEN NULL ELSE ozone END) OVER (PARTITION BY station_id)) AS ozone, weather, temperature_2m, relative_humidity_2m, windspeed_10m, surface_pressure
  FROM conditions
),
filled AS (
  SELECT station_id, datetime, coalesce(CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END, last_value(CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS pm10, coalesce(CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END, last_value(CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS pm2_5, coalesce(CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END, last_value(CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS carbon_monoxide, coalesce(CASE WHEN isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END, last_value(CASE WHEN isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS nitrogen_dioxide, coalesce(CASE WHEN isnan(sulphur_dioxide) THEN NULL ELSE sulphur_dioxide END, last_value(CASE WHEN isnan(sulphur_dioxide) THEN NULL ELSE sulphur_dioxide END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS sulphur_dioxide, coalesce(CASE WHEN isnan(ozone) THEN NULL ELSE ozone END, last_value(CASE WHEN isnan(ozone) THEN NULL ELSE ozone END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS ozone, coalesce(weather, last_value(weather IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS weather, coalesce(CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END, last_value(CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS temperature_2m, coalesce(CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END, last_value(CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS relative_humidity_2m, coalesce(CASE WHEN isnan(windspeed_10m) THEN NULL ELSE windspeed_10m END, last_value(CASE WHEN isnan(windspeed_10m) THEN NULL ELSE windspeed_10m END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS windspeed_10m, coalesce(CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END, last_value(CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS surface_pressure
  FROM imputed
),
kept AS (SELECT * FROM filled WHERE station_id IS NOT NULL AND datetime IS NOT NULL AND weather IS NOT NULL AND pm10 IS NOT NULL AND NOT isnan(pm10) AND pm2_5 IS NOT NULL AND NOT isnan(pm2_5) AND carbon_monoxide IS NOT NULL AND NOT isnan(carbon_monoxide) AND nitrogen_dioxide IS NOT NULL AND NOT isnan(nitrogen_dioxide) AND sulphur_dioxide IS NOT NULL AND NOT isnan(sulphur_dioxide) AND ozone IS NOT NULL AND NOT isnan(ozone) AND temperature_2m IS NOT NULL AND NOT isnan(temperature_2m) AND relative_humidity_2m IS NOT NULL AND NOT isnan(relative_humidity_2m) AND windspeed_10m IS NOT NULL AND NOT isnan(windspeed_10m) AND surface_pressure IS NOT NULL AND NOT isnan(surface_pressure)),
codes AS (SELECT weather, CAST(row_number() OVER (ORDER BY weather) - 1 AS INTEGER) AS weather_code FROM (SELECT DISTINCT weather FROM kept)),
matrix AS (
  SELECT k.station_id, k.datetime, k.pm10, k.carbon_monoxide, k.nitrogen_dioxide, k.sulphur_dioxide, k.ozone, c.weather_code,
         k.temperature_2m, k.relative_humidity_2m, k.windspeed_10m, k.surface_pressure,
         CAST(hour(k.datetime) AS INTEGER) AS hour, CAST(day(k.datetime) AS INTEGER) AS day, CAST(month(k.datetime) AS INTEGER) AS month,
         CAST(isodow(k.datetime) - 1 AS INTEGER) AS dow, CASE WHEN isodow(k.datetime) >= 6 THEN 1 ELSE 0 END AS is_weekend,
         k.pm2_5
  FROM kept k JOIN codes c ON k.weather = c.weather
)
