WITH d AS (SELECT DISTINCT * FROM issued_forecasts),
t AS (SELECT run_id, count(*) AS total FROM issued_forecasts GROUP BY run_id)
SELECT d.run_id, any_value(station_id) AS station_id, any_value(issued_at) AS issued_at, any_value(model_version) AS model_version,
       CAST(count(DISTINCT step) AS INTEGER) AS steps, CAST(max(step) AS INTEGER) AS horizon,
       min(datetime) AS first_datetime, max(datetime) AS last_datetime,
       CAST(count(DISTINCT step) FILTER (WHERE pred_aqi IS NULL OR isnan(pred_aqi)) AS INTEGER) AS null_preds,
       CAST(any_value(t.total) / count(*) AS INTEGER) AS copies
FROM d JOIN t USING (run_id) GROUP BY d.run_id
