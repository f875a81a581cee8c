WITH r AS (
  SELECT station_id, greatest(DATE '2024-11-01', commissioned_on) AS a,
         least(DATE '2025-01-31', coalesce(decommissioned_on, DATE '2025-01-31')) AS b
  FROM stations
),
c AS (
  SELECT station_id, b, unnest(generate_series(a, b, INTERVAL 31 DAY)) AS s FROM r WHERE a <= b
)
SELECT station_id, CAST(row_number() OVER (PARTITION BY station_id ORDER BY s) AS INTEGER) AS chunk_no,
       CAST(s AS DATE) AS start_date, least(CAST(s + INTERVAL 30 DAY AS DATE), b) AS end_date
FROM c
