WITH p AS (SELECT DISTINCT ON (poll_id) * FROM polls ORDER BY poll_id),
o AS (
  SELECT station_id, polled_at, landed_at,
         TRY_CAST(json_extract(weather_json, '$.utc_offset_seconds') AS BIGINT) AS off
  FROM p WHERE weather_json IS NOT NULL AND json_valid(weather_json)
),
d AS (
  SELECT station_id, CAST(epoch_us(landed_at) - (epoch_us(polled_at) - off * 1000000) AS DOUBLE) / 1e6 AS delay
  FROM o WHERE off IS NOT NULL
)
SELECT station_id, count(*) AS polls, count(*) FILTER (WHERE delay > 3600) AS late_polls,
       max(delay) AS max_delay_s, avg(delay) AS mean_delay_s
FROM d GROUP BY station_id
