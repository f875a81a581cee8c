SELECT DISTINCT model_name, version, created_at, CASE WHEN isnan(metrics['mae']) THEN NULL ELSE metrics['mae'] END AS mae, CASE WHEN isnan(metrics['rmse']) THEN NULL ELSE metrics['rmse'] END AS rmse, CASE WHEN isnan(metrics['r2']) THEN NULL ELSE metrics['r2'] END AS r2, CASE WHEN isnan(metrics['r2_pct']) THEN NULL ELSE metrics['r2_pct'] END AS r2_pct, CASE WHEN isnan(metrics['accuracy']) THEN NULL ELSE metrics['accuracy'] END AS accuracy
FROM model_versions
