WITH last AS (
  SELECT station_id, max(datetime) AS last_datetime FROM readings
  WHERE datetime <= TIMESTAMP '2025-01-20 00:00:00' GROUP BY station_id
)
SELECT s.station_id, latitude, longitude, last_datetime,
       epoch(TIMESTAMP '2025-01-20 00:00:00' - last_datetime) / 3600 AS hours_silent,
       coalesce(CAST(last_datetime AS DATE), greatest(commissioned_on, DATE '2024-11-01')) AS start_date,
       DATE '2025-01-20' AS end_date
FROM stations s LEFT JOIN last USING (station_id)
WHERE commissioned_on <= DATE '2025-01-20' AND (decommissioned_on IS NULL OR decommissioned_on >= DATE '2025-01-20')
  AND (last_datetime IS NULL OR TIMESTAMP '2025-01-20 00:00:00' - last_datetime > INTERVAL 6 HOUR)
