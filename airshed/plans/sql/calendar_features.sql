SELECT station_id, datetime,
       CAST(hour(datetime) AS INTEGER) AS hour,
       CAST(day(datetime) AS INTEGER) AS day,
       CAST(month(datetime) AS INTEGER) AS month,
       CAST(isodow(datetime) - 1 AS INTEGER) AS dow,
       CASE WHEN isodow(datetime) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM readings
