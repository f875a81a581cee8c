WITH
-- @include new_rows
SELECT * FROM new_rows
