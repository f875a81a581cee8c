WITH
-- @include scored
,
valid AS (
  SELECT station_id, datetime, 'pm25' AS pollutant, pm2_5 AS c FROM readings
  UNION ALL SELECT station_id, datetime, 'pm10', pm10 FROM readings
  UNION ALL SELECT station_id, datetime, 'o3', ozone / 2.0::DOUBLE FROM readings
  UNION ALL SELECT station_id, datetime, 'no2', nitrogen_dioxide / 1.88::DOUBLE FROM readings
  UNION ALL SELECT station_id, datetime, 'so2', sulphur_dioxide / 2.62::DOUBLE FROM readings
  UNION ALL SELECT station_id, datetime, 'co', carbon_monoxide / 1145.0::DOUBLE FROM readings
),
hourly AS (
  SELECT station_id, CAST(datetime AS DATE) AS date, hour(datetime) AS h, pollutant, avg(c) AS c
  FROM valid WHERE c >= 0 AND NOT isnan(c) GROUP BY ALL
),
moving AS (
  SELECT station_id, date, pollutant, s.h0, avg(c) AS c
  FROM hourly JOIN (SELECT unnest(range(17)) AS h0) s ON h BETWEEN s.h0 AND s.h0 + 7
  WHERE pollutant IN ('o3', 'co') GROUP BY ALL HAVING count(*) >= 6
),
daily AS (
  SELECT station_id, date, pollutant, avg(c) AS c FROM hourly WHERE pollutant IN ('pm25', 'pm10') GROUP BY ALL HAVING count(*) >= 18
  UNION ALL SELECT station_id, date, pollutant, max(c) FROM hourly WHERE pollutant IN ('no2', 'so2') GROUP BY ALL
  UNION ALL SELECT station_id, date, pollutant, max(c) FROM moving GROUP BY ALL
),
exact AS (
  SELECT station_id, date, pollutant, CAST(round(c, 6) AS DECIMAL(20, 6)) AS c FROM daily
),
cut AS (
  SELECT station_id, date, pollutant,
         CASE WHEN pollutant IN ('pm25', 'co') THEN CAST(floor(c * 10) AS DOUBLE) / 10 ELSE CAST(floor(c) AS DOUBLE) END AS c
  FROM exact
),
day_sub AS (
  SELECT cut.station_id, cut.date, bp.ord, bp.label,
         (bp.ihigh - bp.ilow) / (bp.chigh - bp.clow) * (cut.c - bp.clow) + bp.ilow AS s
  FROM cut JOIN bp ON cut.pollutant = bp.pollutant AND cut.c BETWEEN bp.clow AND bp.chigh
),
day_top AS (SELECT station_id, date, max(s) AS top FROM day_sub GROUP BY ALL),
day_aqi AS (
  SELECT d.station_id, d.date, arg_min(d.label, d.ord) AS label,
         CASE
           WHEN t.top * 10 - floor(t.top * 10) = 0.5 AND t.top * 2 - (t.top * 10 - t.top * 8) > 0 THEN floor(t.top * 10) + 1
           WHEN t.top * 10 - floor(t.top * 10) = 0.5 AND t.top * 2 - (t.top * 10 - t.top * 8) < 0 THEN floor(t.top * 10)
           ELSE round_even(t.top * 10, 0)
         END / 10.0::DOUBLE AS aqi
  FROM day_sub d JOIN day_top t ON d.station_id = t.station_id AND d.date = t.date AND d.s = t.top
  GROUP BY d.station_id, d.date, t.top
)
SELECT station_id, date, aqi, label AS dominant_pollutant,
       CASE
         WHEN aqi <= 50 THEN 'Good'
         WHEN aqi <= 100 THEN 'Moderate'
         WHEN aqi <= 150 THEN 'Unhealthy for Sensitive Groups'
         WHEN aqi <= 200 THEN 'Unhealthy'
         WHEN aqi <= 300 THEN 'Very Unhealthy'
         ELSE 'Hazardous'
       END AS category
FROM day_aqi
