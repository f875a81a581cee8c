WITH
-- @include resampled
SELECT * FROM resampled
