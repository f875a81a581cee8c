WITH
-- @include train_lags
, t AS (SELECT *, count(*) OVER (PARTITION BY station_id) AS mm FROM train_lags WHERE rn > 24)
SELECT station_id, datetime, aqi, CASE WHEN rn - 24 <= floor(0.8 * mm) THEN 'train' ELSE 'test' END AS split FROM t
