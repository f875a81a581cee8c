WITH
-- @include scored
SELECT station_id, datetime, aqi, dominant_pollutant, category FROM scored
