bp(pollutant, ord, label, clow, chigh, ilow, ihigh) AS (
  VALUES
  ('pm25', 0, 'PM2.5', 0.0::DOUBLE, 12.0::DOUBLE, 0.0::DOUBLE, 50.0::DOUBLE),
  ('pm25', 0, 'PM2.5', 12.1::DOUBLE, 35.4::DOUBLE, 51.0::DOUBLE, 100.0::DOUBLE),
  ('pm25', 0, 'PM2.5', 35.5::DOUBLE, 55.4::DOUBLE, 101.0::DOUBLE, 150.0::DOUBLE),
  ('pm25', 0, 'PM2.5', 55.5::DOUBLE, 150.4::DOUBLE, 151.0::DOUBLE, 200.0::DOUBLE),
  ('pm25', 0, 'PM2.5', 150.5::DOUBLE, 250.4::DOUBLE, 201.0::DOUBLE, 300.0::DOUBLE),
  ('pm25', 0, 'PM2.5', 250.5::DOUBLE, 350.4::DOUBLE, 301.0::DOUBLE, 400.0::DOUBLE),
  ('pm25', 0, 'PM2.5', 350.5::DOUBLE, 500.4::DOUBLE, 401.0::DOUBLE, 500.0::DOUBLE),
  ('pm10', 1, 'PM10', 0.0::DOUBLE, 54.0::DOUBLE, 0.0::DOUBLE, 50.0::DOUBLE),
  ('pm10', 1, 'PM10', 55.0::DOUBLE, 154.0::DOUBLE, 51.0::DOUBLE, 100.0::DOUBLE),
  ('pm10', 1, 'PM10', 155.0::DOUBLE, 254.0::DOUBLE, 101.0::DOUBLE, 150.0::DOUBLE),
  ('pm10', 1, 'PM10', 255.0::DOUBLE, 354.0::DOUBLE, 151.0::DOUBLE, 200.0::DOUBLE),
  ('pm10', 1, 'PM10', 355.0::DOUBLE, 424.0::DOUBLE, 201.0::DOUBLE, 300.0::DOUBLE),
  ('pm10', 1, 'PM10', 425.0::DOUBLE, 504.0::DOUBLE, 301.0::DOUBLE, 400.0::DOUBLE),
  ('pm10', 1, 'PM10', 505.0::DOUBLE, 604.0::DOUBLE, 401.0::DOUBLE, 500.0::DOUBLE),
  ('o3', 2, 'O3', 0.0::DOUBLE, 54.0::DOUBLE, 0.0::DOUBLE, 50.0::DOUBLE),
  ('o3', 2, 'O3', 55.0::DOUBLE, 70.0::DOUBLE, 51.0::DOUBLE, 100.0::DOUBLE),
  ('o3', 2, 'O3', 71.0::DOUBLE, 85.0::DOUBLE, 101.0::DOUBLE, 150.0::DOUBLE),
  ('o3', 2, 'O3', 86.0::DOUBLE, 105.0::DOUBLE, 151.0::DOUBLE, 200.0::DOUBLE),
  ('o3', 2, 'O3', 106.0::DOUBLE, 200.0::DOUBLE, 201.0::DOUBLE, 300.0::DOUBLE),
  ('no2', 3, 'NO2', 0.0::DOUBLE, 53.0::DOUBLE, 0.0::DOUBLE, 50.0::DOUBLE),
  ('no2', 3, 'NO2', 54.0::DOUBLE, 100.0::DOUBLE, 51.0::DOUBLE, 100.0::DOUBLE),
  ('no2', 3, 'NO2', 101.0::DOUBLE, 360.0::DOUBLE, 101.0::DOUBLE, 150.0::DOUBLE),
  ('no2', 3, 'NO2', 361.0::DOUBLE, 649.0::DOUBLE, 151.0::DOUBLE, 200.0::DOUBLE),
  ('no2', 3, 'NO2', 650.0::DOUBLE, 1249.0::DOUBLE, 201.0::DOUBLE, 300.0::DOUBLE),
  ('so2', 4, 'SO2', 0.0::DOUBLE, 35.0::DOUBLE, 0.0::DOUBLE, 50.0::DOUBLE),
  ('so2', 4, 'SO2', 36.0::DOUBLE, 75.0::DOUBLE, 51.0::DOUBLE, 100.0::DOUBLE),
  ('so2', 4, 'SO2', 76.0::DOUBLE, 185.0::DOUBLE, 101.0::DOUBLE, 150.0::DOUBLE),
  ('so2', 4, 'SO2', 186.0::DOUBLE, 304.0::DOUBLE, 151.0::DOUBLE, 200.0::DOUBLE),
  ('so2', 4, 'SO2', 305.0::DOUBLE, 604.0::DOUBLE, 201.0::DOUBLE, 300.0::DOUBLE),
  ('co', 5, 'CO', 0.0::DOUBLE, 4.4::DOUBLE, 0.0::DOUBLE, 50.0::DOUBLE),
  ('co', 5, 'CO', 4.5::DOUBLE, 9.4::DOUBLE, 51.0::DOUBLE, 100.0::DOUBLE),
  ('co', 5, 'CO', 9.5::DOUBLE, 12.4::DOUBLE, 101.0::DOUBLE, 150.0::DOUBLE),
  ('co', 5, 'CO', 12.5::DOUBLE, 15.4::DOUBLE, 151.0::DOUBLE, 200.0::DOUBLE),
  ('co', 5, 'CO', 15.5::DOUBLE, 30.4::DOUBLE, 201.0::DOUBLE, 300.0::DOUBLE)
),
r AS (
  SELECT row_number() OVER () AS rid, *
  FROM readings
),
conc AS (
  SELECT rid, 'pm25' AS pollutant, CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END AS c FROM r
  UNION ALL SELECT rid, 'pm10', CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END FROM r
  UNION ALL SELECT rid, 'o3', CASE WHEN isnan(ozone) THEN NULL ELSE ozone END / 2.0::DOUBLE FROM r
  UNION ALL SELECT rid, 'no2', CASE WHEN isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END / 1.88::DOUBLE FROM r
  UNION ALL SELECT rid, 'so2', CASE WHEN isnan(sulphur_dioxide) THEN NULL ELSE sulphur_dioxide END / 2.62::DOUBLE FROM r
  UNION ALL SELECT rid, 'co', CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END / 1145.0::DOUBLE FROM r
),
sub AS (
  SELECT conc.rid, bp.ord, bp.label,
         (bp.ihigh - bp.ilow) / (bp.chigh - bp.clow) * (conc.c - bp.clow) + bp.ilow AS s
  FROM conc JOIN bp ON conc.pollutant = bp.pollutant AND conc.c >= bp.clow AND conc.c <= bp.chigh
),
topv AS (
  SELECT rid, max(s) AS top FROM sub GROUP BY rid
),
dom AS (
  SELECT sub.rid, topv.top, arg_min(sub.label, sub.ord) AS label
  FROM sub JOIN topv ON sub.rid = topv.rid AND sub.s = topv.top
  GROUP BY sub.rid, topv.top
),
rounded AS (
  SELECT rid, label,
         CASE
           WHEN top * 10 - floor(top * 10) = 0.5 AND top * 2 - (top * 10 - top * 8) > 0 THEN floor(top * 10) + 1
           WHEN top * 10 - floor(top * 10) = 0.5 AND top * 2 - (top * 10 - top * 8) < 0 THEN floor(top * 10)
           ELSE round_even(top * 10, 0)
         END / 10.0::DOUBLE AS aqi
  FROM dom
),
scored AS (
  SELECT r.*, rounded.aqi, coalesce(rounded.label, 'N/A') AS dominant_pollutant,
         CASE
           WHEN rounded.aqi IS NULL THEN 'No data'
           WHEN rounded.aqi <= 50 THEN 'Good'
           WHEN rounded.aqi <= 100 THEN 'Moderate'
           WHEN rounded.aqi <= 150 THEN 'Unhealthy for Sensitive Groups'
           WHEN rounded.aqi <= 200 THEN 'Unhealthy'
           WHEN rounded.aqi <= 300 THEN 'Very Unhealthy'
           ELSE 'Hazardous'
         END AS category
  FROM r LEFT JOIN rounded ON r.rid = rounded.rid
)
