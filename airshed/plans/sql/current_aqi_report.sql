WITH
-- @include serve_lags
, ranked AS (
  SELECT station_id, datetime, aqi,
         row_number() OVER (PARTITION BY station_id ORDER BY datetime DESC, aqi DESC) AS rn
  FROM serve_lags
),
c AS (
  SELECT station_id, datetime, aqi,
         CASE WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Moderate'
              WHEN aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN aqi <= 200 THEN 'Unhealthy'
              WHEN aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS category
  FROM ranked WHERE rn = 1
)
SELECT station_id, datetime, aqi, category,
       CASE category WHEN 'Good' THEN '#2ECC71' WHEN 'Moderate' THEN '#F1C40F'
            WHEN 'Unhealthy for Sensitive Groups' THEN '#E67E22' WHEN 'Unhealthy' THEN '#E74C3C'
            WHEN 'Very Unhealthy' THEN '#8E44AD' ELSE '#7E0023' END AS colour,
       printf('%.1f', aqi) AS aqi_text,
       strftime(datetime, '%Y-%m-%d %H:%M') AS updated_text
FROM c
