WITH span AS (
  SELECT station_id, CAST(min(datetime) AS DATE) AS d0, CAST(max(datetime) AS DATE) AS d1 FROM readings GROUP BY station_id
),
grid AS (
  SELECT station_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date FROM span
),
r AS (
  SELECT station_id, CAST(datetime AS DATE) AS date, date_trunc('hour', datetime) AS hour,
         (temperature_2m IS NOT NULL AND NOT isnan(temperature_2m) AND relative_humidity_2m IS NOT NULL AND NOT isnan(relative_humidity_2m) AND dew_point_2m IS NOT NULL AND NOT isnan(dew_point_2m) AND apparent_temperature IS NOT NULL AND NOT isnan(apparent_temperature) AND precipitation IS NOT NULL AND NOT isnan(precipitation) AND rain IS NOT NULL AND NOT isnan(rain) AND snowfall IS NOT NULL AND NOT isnan(snowfall) AND surface_pressure IS NOT NULL AND NOT isnan(surface_pressure) AND cloud_cover IS NOT NULL AND NOT isnan(cloud_cover) AND windspeed_10m IS NOT NULL AND NOT isnan(windspeed_10m) AND winddirection_10m IS NOT NULL AND NOT isnan(winddirection_10m) AND pm10 IS NOT NULL AND NOT isnan(pm10) AND pm2_5 IS NOT NULL AND NOT isnan(pm2_5) AND carbon_monoxide IS NOT NULL AND NOT isnan(carbon_monoxide) AND nitrogen_dioxide IS NOT NULL AND NOT isnan(nitrogen_dioxide) AND sulphur_dioxide IS NOT NULL AND NOT isnan(sulphur_dioxide) AND ozone IS NOT NULL AND NOT isnan(ozone) AND aerosol_optical_depth IS NOT NULL AND NOT isnan(aerosol_optical_depth) AND dust IS NOT NULL AND NOT isnan(dust) AND uv_index IS NOT NULL AND NOT isnan(uv_index)) AS complete
  FROM readings
),
agg AS (
  SELECT station_id, date, count(*) AS rows, count(DISTINCT hour) AS hours_present,
         count(DISTINCT hour) FILTER (WHERE complete) AS complete_hours
  FROM r GROUP BY ALL
)
SELECT g.station_id, g.date, coalesce(a.rows, 0) AS rows,
       CAST(coalesce(a.hours_present, 0) AS INTEGER) AS hours_present,
       CAST(coalesce(a.complete_hours, 0) AS INTEGER) AS complete_hours
FROM grid g LEFT JOIN agg a ON g.station_id = a.station_id AND g.date = a.date
