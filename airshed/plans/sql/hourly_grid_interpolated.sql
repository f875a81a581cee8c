WITH
-- @include interpolated
SELECT * FROM interpolated
