WITH
-- @include pairs
SELECT run_id, station_id, issued_at, step, datetime, pred_aqi, model_name, model_version, actual FROM pairs
