WITH h AS (
  SELECT DISTINCT station_id, date_trunc('hour', datetime) AS hour FROM readings
),
l AS (
  SELECT station_id, hour, lag(hour) OVER (PARTITION BY station_id ORDER BY hour) AS prev FROM h
)
SELECT station_id, prev + INTERVAL 1 HOUR AS gap_start, hour - INTERVAL 1 HOUR AS gap_end,
       CAST(epoch(hour - prev) / 3600 - 1 AS INTEGER) AS missing_hours
FROM l WHERE hour - prev > INTERVAL 1 HOUR
