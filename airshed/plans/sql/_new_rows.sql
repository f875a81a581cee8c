-- @include polls_decoded
, fresh AS (
  SELECT a.* FROM arrivals a
  WHERE NOT EXISTS (SELECT 1 FROM readings r WHERE r.station_id = a.station_id AND r.datetime = a.datetime)
),
new_rows AS (
  SELECT poll_id, station_id, datetime, temperature_2m, relative_humidity_2m, dew_point_2m, apparent_temperature, precipitation, rain, snowfall, surface_pressure, cloud_cover, windspeed_10m, winddirection_10m, pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone, aerosol_optical_depth, dust, uv_index
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id, datetime ORDER BY polled_at, poll_id) AS rn FROM fresh)
  WHERE rn = 1
)
