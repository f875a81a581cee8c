WITH
-- @include polls_decoded
,
-- @include scored_arrivals
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY datetime DESC, polled_at DESC, poll_id DESC) AS rn
  FROM scored
)
SELECT station_id, datetime, aqi, dominant_pollutant, category, poll_id FROM ranked WHERE rn = 1
