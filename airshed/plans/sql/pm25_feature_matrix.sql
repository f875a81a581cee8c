WITH
-- @include pm25_matrix
SELECT * FROM matrix
