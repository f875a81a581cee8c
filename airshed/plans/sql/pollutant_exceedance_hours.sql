WITH
-- @include scored
, hours AS (
  SELECT r.station_id, date_trunc('hour', r.datetime) AS hour, sub.ord, max(sub.s) AS s
  FROM r JOIN sub ON r.rid = sub.rid WHERE sub.s IS NOT NULL GROUP BY ALL
)
SELECT station_id, CAST(date_trunc('month', hour) AS DATE) AS month,
       ['PM2.5', 'PM10', 'O3', 'NO2', 'SO2', 'CO'][ord + 1] AS pollutant,
       count(*) AS scored_hours, count(*) FILTER (WHERE s > 100.5) AS exceedance_hours
FROM hours GROUP BY ALL
