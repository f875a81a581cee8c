WITH d AS (
  SELECT DISTINCT station_id, datetime, temperature_2m, relative_humidity_2m, dew_point_2m, apparent_temperature, precipitation, rain, snowfall, surface_pressure, cloud_cover, windspeed_10m, winddirection_10m, pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone, aerosol_optical_depth, dust, uv_index FROM readings
),
k AS (
  SELECT station_id, datetime, count(*) AS versions FROM d GROUP BY ALL
),
s AS (
  SELECT station_id, count(*) AS rows,
         sum(CAST(temperature_2m IS NULL AS INTEGER) + CAST(relative_humidity_2m IS NULL AS INTEGER) + CAST(dew_point_2m IS NULL AS INTEGER) + CAST(apparent_temperature IS NULL AS INTEGER) + CAST(precipitation IS NULL AS INTEGER) + CAST(rain IS NULL AS INTEGER) + CAST(snowfall IS NULL AS INTEGER) + CAST(surface_pressure IS NULL AS INTEGER) + CAST(cloud_cover IS NULL AS INTEGER) + CAST(windspeed_10m IS NULL AS INTEGER) + CAST(winddirection_10m IS NULL AS INTEGER) + CAST(pm10 IS NULL AS INTEGER) + CAST(pm2_5 IS NULL AS INTEGER) + CAST(carbon_monoxide IS NULL AS INTEGER) + CAST(nitrogen_dioxide IS NULL AS INTEGER) + CAST(sulphur_dioxide IS NULL AS INTEGER) + CAST(ozone IS NULL AS INTEGER) + CAST(aerosol_optical_depth IS NULL AS INTEGER) + CAST(dust IS NULL AS INTEGER) + CAST(uv_index IS NULL AS INTEGER)) AS null_cells,
         sum(CAST(coalesce(isnan(temperature_2m), false) AS INTEGER) + CAST(coalesce(isnan(relative_humidity_2m), false) AS INTEGER) + CAST(coalesce(isnan(dew_point_2m), false) AS INTEGER) + CAST(coalesce(isnan(apparent_temperature), false) AS INTEGER) + CAST(coalesce(isnan(precipitation), false) AS INTEGER) + CAST(coalesce(isnan(rain), false) AS INTEGER) + CAST(coalesce(isnan(snowfall), false) AS INTEGER) + CAST(coalesce(isnan(surface_pressure), false) AS INTEGER) + CAST(coalesce(isnan(cloud_cover), false) AS INTEGER) + CAST(coalesce(isnan(windspeed_10m), false) AS INTEGER) + CAST(coalesce(isnan(winddirection_10m), false) AS INTEGER) + CAST(coalesce(isnan(pm10), false) AS INTEGER) + CAST(coalesce(isnan(pm2_5), false) AS INTEGER) + CAST(coalesce(isnan(carbon_monoxide), false) AS INTEGER) + CAST(coalesce(isnan(nitrogen_dioxide), false) AS INTEGER) + CAST(coalesce(isnan(sulphur_dioxide), false) AS INTEGER) + CAST(coalesce(isnan(ozone), false) AS INTEGER) + CAST(coalesce(isnan(aerosol_optical_depth), false) AS INTEGER) + CAST(coalesce(isnan(dust), false) AS INTEGER) + CAST(coalesce(isnan(uv_index), false) AS INTEGER)) AS nan_cells,
         sum(CAST(coalesce(temperature_2m < 0, false) AS INTEGER) + CAST(coalesce(relative_humidity_2m < 0, false) AS INTEGER) + CAST(coalesce(dew_point_2m < 0, false) AS INTEGER) + CAST(coalesce(apparent_temperature < 0, false) AS INTEGER) + CAST(coalesce(precipitation < 0, false) AS INTEGER) + CAST(coalesce(rain < 0, false) AS INTEGER) + CAST(coalesce(snowfall < 0, false) AS INTEGER) + CAST(coalesce(surface_pressure < 0, false) AS INTEGER) + CAST(coalesce(cloud_cover < 0, false) AS INTEGER) + CAST(coalesce(windspeed_10m < 0, false) AS INTEGER) + CAST(coalesce(winddirection_10m < 0, false) AS INTEGER) + CAST(coalesce(pm10 < 0, false) AS INTEGER) + CAST(coalesce(pm2_5 < 0, false) AS INTEGER) + CAST(coalesce(carbon_monoxide < 0, false) AS INTEGER) + CAST(coalesce(nitrogen_dioxide < 0, false) AS INTEGER) + CAST(coalesce(sulphur_dioxide < 0, false) AS INTEGER) + CAST(coalesce(ozone < 0, false) AS INTEGER) + CAST(coalesce(aerosol_optical_depth < 0, false) AS INTEGER) + CAST(coalesce(dust < 0, false) AS INTEGER) + CAST(coalesce(uv_index < 0, false) AS INTEGER)) AS negative_cells
  FROM readings GROUP BY station_id
)
SELECT s.station_id, s.rows,
       (SELECT count(*) FROM d WHERE d.station_id = s.station_id) AS distinct_rows,
       (SELECT count(*) FROM k WHERE k.station_id = s.station_id) AS keys,
       (SELECT count(*) FROM k WHERE k.station_id = s.station_id AND versions > 1) AS revised_keys,
       CAST(s.null_cells AS BIGINT) AS null_cells, CAST(s.nan_cells AS BIGINT) AS nan_cells, CAST(s.negative_cells AS BIGINT) AS negative_cells
FROM s
