WITH
-- @include polls_decoded
,
-- @include scored_arrivals
,
landed AS (SELECT poll_id, min(landed_at) AS landed_at FROM polls GROUP BY poll_id),
arrived AS (
  SELECT DISTINCT ON (s.poll_id) s.poll_id, station_id, datetime, aqi, category, landed_at
  FROM scored s JOIN landed ON s.poll_id = landed.poll_id WHERE aqi IS NOT NULL ORDER BY s.poll_id, aqi DESC
),
later AS (
  SELECT a.* FROM arrived a WHERE NOT EXISTS (
    SELECT 1 FROM arrived b WHERE b.station_id = a.station_id AND b.datetime >= a.datetime
      AND (b.landed_at, b.poll_id) < (a.landed_at, a.poll_id))
),
told AS (SELECT *, lag(category) OVER (PARTITION BY station_id ORDER BY datetime) AS previous_category FROM later)
SELECT station_id, datetime, previous_category, category, aqi FROM told WHERE category <> previous_category
