WITH
-- @include pm25_matrix
SELECT station_id, datetime,
       (CAST(pm10 AS DOUBLE) - avg(CAST(pm10 AS DOUBLE)) OVER ()) / CASE WHEN stddev_pop(CAST(pm10 AS DOUBLE)) OVER () = 0 THEN 1.0 ELSE stddev_pop(CAST(pm10 AS DOUBLE)) OVER () END AS pm10,
       (CAST(carbon_monoxide AS DOUBLE) - avg(CAST(carbon_monoxide AS DOUBLE)) OVER ()) / CASE WHEN stddev_pop(CAST(carbon_monoxide AS DOUBLE)) OVER () = 0 THEN 1.0 ELSE stddev_pop(CAST(carbon_monoxide AS DOUBLE)) OVER () END AS carbon_monoxide,
       (CAST(nitrogen_dioxide AS DOUBLE) - avg(CAST(nitrogen_dioxide AS DOUBLE)) OVER ()) / CASE WHEN stddev_pop(CAST(nitrogen_dioxide AS DOUBLE)) OVER () = 0 THEN 1.0 ELSE stddev_pop(CAST(nitrogen_dioxide AS DOUBLE)) OVER () END AS nitrogen_dioxide,
       (CAST(sulphur_dioxide AS DOUBLE) - avg(CAST(sulphur_dioxide AS DOUBLE)) OVER ()) / CASE WHEN stddev_pop(CAST(sulphur_dioxide AS DOUBLE)) OVER () = 0 THEN 1.0 ELSE stddev_pop(CAST(sulphur_dioxide AS DOUBLE)) OVER () END AS sulphur_dioxide,
       (CAST(ozone AS DOUBLE) - avg(CAST(ozone AS DOUBLE)) OVER ()) / CASE WHEN stddev_pop(CAST(ozone AS DOUBLE)) OVER () = 0 THEN 1.0 ELSE stddev_pop(CAST(ozone AS DOUBLE)) OVER () END AS ozone,
       (CAST(weather_code AS DOUBLE) - avg(CAST(weather_code AS DOUBLE)) OVER ()) / CASE WHEN stddev_pop(CAST(weather_code AS DOUBLE)) OVER () = 0 THEN 1.0 ELSE stddev_pop(CAST(weather_code AS DOUBLE)) OVER () END AS weather_code,
       (CAST(temperature_2m AS DOUBLE) - avg(CAST(temperature_2m AS DOUBLE)) OVER ()) / CASE WHEN stddev_pop(CAST(temperature_2m AS DOUBLE)) OVER () = 0 THEN 1.0 ELSE stddev_pop(CAST(temperature_2m AS DOUBLE)) OVER () END AS temperature_2m,
       (CAST(relative_humidity_2m AS DOUBLE) - avg(CAST(relative_humidity_2m AS DOUBLE)) OVER ()) / CASE WHEN stddev_pop(CAST(relative_humidity_2m AS DOUBLE)) OVER () = 0 THEN 1.0 ELSE stddev_pop(CAST(relative_humidity_2m AS DOUBLE)) OVER () END AS relative_humidity_2m,
       (CAST(windspeed_10m AS DOUBLE) - avg(CAST(windspeed_10m AS DOUBLE)) OVER ()) / CASE WHEN stddev_pop(CAST(windspeed_10m AS DOUBLE)) OVER () = 0 THEN 1.0 ELSE stddev_pop(CAST(windspeed_10m AS DOUBLE)) OVER () END AS windspeed_10m,
       (CAST(surface_pressure AS DOUBLE) - avg(CAST(surface_pressure AS DOUBLE)) OVER ()) / CASE WHEN stddev_pop(CAST(surface_pressure AS DOUBLE)) OVER () = 0 THEN 1.0 ELSE stddev_pop(CAST(surface_pressure AS DOUBLE)) OVER () END AS surface_pressure,
       (CAST(hour AS DOUBLE) - avg(CAST(hour AS DOUBLE)) OVER ()) / CASE WHEN stddev_pop(CAST(hour AS DOUBLE)) OVER () = 0 THEN 1.0 ELSE stddev_pop(CAST(hour AS DOUBLE)) OVER () END AS hour,
       (CAST(day AS DOUBLE) - avg(CAST(day AS DOUBLE)) OVER ()) / CASE WHEN stddev_pop(CAST(day AS DOUBLE)) OVER () = 0 THEN 1.0 ELSE stddev_pop(CAST(day AS DOUBLE)) OVER () END AS day,
       (CAST(month AS DOUBLE) - avg(CAST(month AS DOUBLE)) OVER ()) / CASE WHEN stddev_pop(CAST(month AS DOUBLE)) OVER () = 0 THEN 1.0 ELSE stddev_pop(CAST(month AS DOUBLE)) OVER () END AS month,
       (CAST(dow AS DOUBLE) - avg(CAST(dow AS DOUBLE)) OVER ()) / CASE WHEN stddev_pop(CAST(dow AS DOUBLE)) OVER () = 0 THEN 1.0 ELSE stddev_pop(CAST(dow AS DOUBLE)) OVER () END AS dow,
       (CAST(is_weekend AS DOUBLE) - avg(CAST(is_weekend AS DOUBLE)) OVER ()) / CASE WHEN stddev_pop(CAST(is_weekend AS DOUBLE)) OVER () = 0 THEN 1.0 ELSE stddev_pop(CAST(is_weekend AS DOUBLE)) OVER () END AS is_weekend,
       pm2_5
FROM matrix
