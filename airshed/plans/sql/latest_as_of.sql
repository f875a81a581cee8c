WITH
-- @include polls_decoded
SELECT * FROM arrivals
