WITH
-- @include scored
, h AS (
  SELECT station_id, date_trunc('hour', datetime) AS hour, max(aqi) AS aqi
  FROM scored WHERE aqi IS NOT NULL GROUP BY ALL
),
u AS (
  SELECT *, epoch(hour) / 3600 - row_number() OVER (PARTITION BY station_id ORDER BY hour) AS g
  FROM h WHERE aqi > 150
)
SELECT station_id, min(hour) AS start, max(hour) AS "end", CAST(count(*) AS INTEGER) AS hours, max(aqi) AS peak_aqi
FROM u GROUP BY station_id, g
