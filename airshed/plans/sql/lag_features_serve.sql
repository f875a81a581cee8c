WITH
-- @include serve_lags
SELECT station_id, datetime, aqi, aqi_lag_1, aqi_lag_2, aqi_lag_3, aqi_lag_4, aqi_lag_5, aqi_lag_6, aqi_lag_7, aqi_lag_8, aqi_lag_9, aqi_lag_10, aqi_lag_11, aqi_lag_12, aqi_lag_13, aqi_lag_14, aqi_lag_15, aqi_lag_16, aqi_lag_17, aqi_lag_18, aqi_lag_19, aqi_lag_20, aqi_lag_21, aqi_lag_22, aqi_lag_23, aqi_lag_24 FROM serve_lags
