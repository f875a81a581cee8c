WITH v AS (
  SELECT DISTINCT station_id, datetime, temperature_2m, relative_humidity_2m, dew_point_2m, apparent_temperature, precipitation, rain, snowfall, surface_pressure, cloud_cover, windspeed_10m, winddirection_10m, pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone, aerosol_optical_depth, dust, uv_index FROM readings
),
k AS (
  SELECT station_id, datetime, count(*) AS rows FROM readings GROUP BY ALL HAVING count(*) > 1
)
SELECT k.station_id, k.datetime, k.rows,
       (SELECT count(*) FROM v WHERE v.station_id = k.station_id AND v.datetime = k.datetime) AS versions
FROM k
