WITH
-- @include scored
, c AS (
  SELECT station_id, dominant_pollutant, count(*) AS rows
  FROM scored WHERE aqi IS NOT NULL GROUP BY ALL
)
SELECT station_id, dominant_pollutant, rows,
       rows / sum(rows) OVER (PARTITION BY station_id) AS share
FROM c
