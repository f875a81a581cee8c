WITH
-- @include scored
, s AS (
  SELECT station_id, CAST(datetime AS DATE) AS date, aqi, dominant_pollutant FROM scored WHERE aqi IS NOT NULL
),
days AS (
  SELECT station_id, date, count(*) AS scored_rows,
         CAST(sum(CAST(round(aqi * 10) AS BIGINT)) AS DOUBLE) / (count(*) * 10.0::DOUBLE) AS mean_aqi,
         max(aqi) AS max_aqi
  FROM s GROUP BY station_id, date
),
pol AS (
  SELECT station_id, date, dominant_pollutant, count(*) AS n,
         CASE dominant_pollutant WHEN 'PM2.5' THEN 0 WHEN 'PM10' THEN 1 WHEN 'O3' THEN 2
              WHEN 'NO2' THEN 3 WHEN 'SO2' THEN 4 WHEN 'CO' THEN 5 ELSE 6 END AS ord
  FROM s GROUP BY station_id, date, dominant_pollutant
),
top AS (
  SELECT station_id, date, dominant_pollutant,
         row_number() OVER (PARTITION BY station_id, date ORDER BY n DESC, ord) AS rn
  FROM pol
)
SELECT d.station_id, d.date, d.scored_rows, d.mean_aqi, d.max_aqi,
       CASE WHEN d.max_aqi <= 50 THEN 'Good' WHEN d.max_aqi <= 100 THEN 'Moderate'
            WHEN d.max_aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN d.max_aqi <= 200 THEN 'Unhealthy'
            WHEN d.max_aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS category,
       t.dominant_pollutant AS top_pollutant
FROM days d JOIN top t ON d.station_id = t.station_id AND d.date = t.date AND t.rn = 1
