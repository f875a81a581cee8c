WITH
-- @include interpolated
SELECT station_id, datetime, pm2_5,
       CASE WHEN count(pm2_5) OVER w = 24 THEN avg(pm2_5) OVER w END AS pm2_5_roll
FROM interpolated
WINDOW w AS (PARTITION BY station_id ORDER BY datetime ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
