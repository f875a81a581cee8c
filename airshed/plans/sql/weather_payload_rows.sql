WITH
-- @include polls_decoded
SELECT poll_id, station_id, position, datetime, temperature_2m, relative_humidity_2m, dew_point_2m, apparent_temperature, precipitation, rain, snowfall, surface_pressure, cloud_cover, windspeed_10m, winddirection_10m FROM wrows
