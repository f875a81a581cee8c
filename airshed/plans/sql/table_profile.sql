SELECT station_id, count(*) AS rows, CAST(22 AS INTEGER) AS columns, min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM readings GROUP BY station_id
