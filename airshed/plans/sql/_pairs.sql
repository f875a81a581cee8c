-- @include scored
, fd AS (SELECT DISTINCT ON (run_id, step) * FROM issued_forecasts ORDER BY run_id, step),
hourly AS (
  SELECT fd.run_id, fd.step,
         CAST(sum(CAST(round(aqi * 10) AS BIGINT)) AS DOUBLE) / (count(*) * 10.0::DOUBLE) AS actual
  FROM fd JOIN scored ON fd.station_id = scored.station_id AND scored.datetime >= fd.datetime
    AND scored.datetime < fd.datetime + INTERVAL 1 HOUR
  WHERE aqi IS NOT NULL GROUP BY ALL
),
pairs AS (
  SELECT fd.*, h.actual FROM fd JOIN hourly h ON fd.run_id = h.run_id AND fd.step = h.step
  WHERE fd.pred_aqi IS NOT NULL AND NOT isnan(fd.pred_aqi)
)
