WITH actuals AS (
  WITH
-- @include scored
  SELECT station_id, datetime, aqi FROM scored WHERE aqi IS NOT NULL
),
-- @include polls_decoded
,
ahead AS (SELECT * FROM joined WHERE datetime > polled_at),
predicted AS (
  WITH arrivals AS (SELECT * FROM ahead),
-- @include scored_arrivals
  SELECT rid, station_id, polled_at, datetime, aqi FROM scored WHERE aqi IS NOT NULL
),
pairs AS (
  SELECT p.rid, p.polled_at, p.datetime, p.aqi AS predicted, avg(a.aqi) AS actual
  FROM predicted p JOIN actuals a ON p.station_id = a.station_id AND a.datetime >= p.datetime
    AND a.datetime < p.datetime + INTERVAL 1 HOUR
  GROUP BY ALL
)
SELECT CAST(ceil((epoch_us(datetime) - epoch_us(polled_at)) / 3600000000.0::DOUBLE) AS INTEGER) AS hours_ahead,
       count(*) AS pairs, avg(abs(predicted - actual)) AS mae, sqrt(avg((predicted - actual) ^ 2)) AS rmse
FROM pairs GROUP BY 1
