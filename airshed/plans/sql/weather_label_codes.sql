SELECT weather, CAST(row_number() OVER (ORDER BY weather) - 1 AS INTEGER) AS code, count(*) AS rows
FROM conditions WHERE weather IS NOT NULL GROUP BY weather
