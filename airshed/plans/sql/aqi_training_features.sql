WITH
-- @include train_lags
SELECT station_id, datetime, temperature_2m, relative_humidity_2m, dew_point_2m, apparent_temperature, precipitation, rain, snowfall, surface_pressure, cloud_cover, windspeed_10m, winddirection_10m, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone, aerosol_optical_depth, dust, uv_index,
       CAST(hour(datetime) AS INTEGER) AS hour, CAST(day(datetime) AS INTEGER) AS day, CAST(month(datetime) AS INTEGER) AS month,
       aqi_lag_1, aqi_lag_2, aqi_lag_3, aqi_lag_4, aqi_lag_5, aqi_lag_6, aqi_lag_7, aqi_lag_8, aqi_lag_9, aqi_lag_10, aqi_lag_11, aqi_lag_12, aqi_lag_13, aqi_lag_14, aqi_lag_15, aqi_lag_16, aqi_lag_17, aqi_lag_18, aqi_lag_19, aqi_lag_20, aqi_lag_21, aqi_lag_22, aqi_lag_23, aqi_lag_24, aqi
FROM train_lags WHERE rn > 24
