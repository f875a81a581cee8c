WITH
-- @include pairs
SELECT model_name, model_version, count(DISTINCT run_id) AS runs, count(*) AS pairs,
       avg(abs(pred_aqi - actual)) AS mae, sqrt(avg((pred_aqi - actual) ^ 2)) AS rmse
FROM pairs GROUP BY model_name, model_version
