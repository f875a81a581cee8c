WITH
-- @include trend
SELECT * FROM trend
