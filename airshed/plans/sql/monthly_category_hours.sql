WITH
-- @include scored
, c AS (
  SELECT station_id, CAST(date_trunc('month', datetime) AS DATE) AS month, category, count(*) AS rows
  FROM scored GROUP BY ALL
)
SELECT station_id, month, category, rows,
       rows / sum(rows) OVER (PARTITION BY station_id, month) AS share
FROM c
