WITH
-- @include scored
SELECT r.station_id, r.datetime,
       max(CASE WHEN sub.ord = 0 THEN sub.s END) AS sub_pm25,
       max(CASE WHEN sub.ord = 1 THEN sub.s END) AS sub_pm10,
       max(CASE WHEN sub.ord = 2 THEN sub.s END) AS sub_o3,
       max(CASE WHEN sub.ord = 3 THEN sub.s END) AS sub_no2,
       max(CASE WHEN sub.ord = 4 THEN sub.s END) AS sub_so2,
       max(CASE WHEN sub.ord = 5 THEN sub.s END) AS sub_co
FROM r LEFT JOIN sub ON r.rid = sub.rid
GROUP BY r.rid, r.station_id, r.datetime
