WITH
-- @include coerced
SELECT * FROM coerced
