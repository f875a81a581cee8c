WITH
-- @include scored
, j AS (
  SELECT st.network, CAST(s.datetime AS DATE) AS date, s.station_id, s.aqi
  FROM scored s JOIN stations st ON s.station_id = st.station_id
  WHERE s.aqi IS NOT NULL
)
SELECT network, date, count(DISTINCT station_id) AS stations, count(*) AS scored_rows,
       CAST(sum(CAST(round(aqi * 10) AS BIGINT)) AS DOUBLE) / (count(*) * 10.0::DOUBLE) AS mean_aqi,
       max(aqi) AS max_aqi
FROM j GROUP BY ALL
