WITH
-- @include latest_run
, fc AS (SELECT station_id, datetime, pred_aqi FROM run_rows WHERE CAST(datetime AS DATE) = DATE '2025-01-20'),
-- @include trend
, act AS (
  SELECT station_id, datetime, aqi AS actual_aqi FROM trend
  WHERE CAST(datetime AS DATE) = DATE '2025-01-20' AND station_id IN (SELECT station_id FROM fc)
)
SELECT coalesce(fc.station_id, act.station_id) AS station_id, coalesce(fc.datetime, act.datetime) AS datetime,
       fc.pred_aqi, act.actual_aqi
FROM fc FULL JOIN act ON fc.station_id = act.station_id AND fc.datetime = act.datetime
