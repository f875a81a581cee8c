WITH req(model_name, requested_version) AS (
  VALUES ('aqi_forecast_rf', 0), ('aqi_forecast_rf', 6), ('aqi_forecast_rf', 3), ('pm25_estimator', 0),
         ('pm25_estimator', 9), ('aqi_forecast_rf_small', 2), ('no_such_model', 0)
),
reg AS (SELECT DISTINCT ON (model_name, version) * FROM model_versions ORDER BY model_name, version),
latest AS (SELECT model_name, max(version) AS v FROM reg GROUP BY model_name),
q AS (
  SELECT req.model_name, CAST(req.requested_version AS INTEGER) AS requested_version,
         CASE WHEN req.requested_version = 0 THEN latest.v ELSE req.requested_version END AS v
  FROM req LEFT JOIN latest ON req.model_name = latest.model_name
)
SELECT q.model_name, q.requested_version, reg.version AS resolved_version, reg.artifact_path, reg.metrics
FROM q LEFT JOIN reg ON q.model_name = reg.model_name AND q.v = reg.version
