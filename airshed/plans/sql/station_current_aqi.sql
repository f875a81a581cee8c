WITH
-- @include scored
, ranked AS (
  SELECT station_id, datetime, aqi,
         row_number() OVER (PARTITION BY station_id ORDER BY datetime DESC, aqi DESC) AS rn
  FROM scored WHERE aqi IS NOT NULL
)
SELECT station_id, datetime, aqi,
       CASE WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Moderate'
            WHEN aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN aqi <= 200 THEN 'Unhealthy'
            WHEN aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS category,
       CASE WHEN aqi <= 50 THEN '#2ECC71' WHEN aqi <= 100 THEN '#F1C40F'
            WHEN aqi <= 150 THEN '#E67E22' WHEN aqi <= 200 THEN '#E74C3C'
            WHEN aqi <= 300 THEN '#8E44AD' ELSE '#7E0023' END AS colour
FROM ranked WHERE rn = 1
