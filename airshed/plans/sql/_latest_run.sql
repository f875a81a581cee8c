f AS (SELECT DISTINCT ON (run_id, step) * FROM issued_forecasts ORDER BY run_id, step),
chosen AS (
  SELECT station_id, run_id FROM (
    SELECT station_id, run_id, row_number() OVER (PARTITION BY station_id ORDER BY issued_at DESC, run_id DESC) AS rn
    FROM (SELECT DISTINCT station_id, run_id, issued_at FROM f WHERE issued_at <= TIMESTAMP '2025-01-20 00:00:00')
  ) WHERE rn = 1
),
run_rows AS (SELECT f.* FROM f JOIN chosen USING (station_id, run_id))
