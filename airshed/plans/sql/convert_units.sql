SELECT station_id, datetime,
       CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END AS pm2_5,
       CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS pm10,
       CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END / 1145.0::DOUBLE AS co_ppm,
       CASE WHEN isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END / 1.88::DOUBLE AS no2_ppb,
       CASE WHEN isnan(sulphur_dioxide) THEN NULL ELSE sulphur_dioxide END / 2.62::DOUBLE AS so2_ppb,
       CASE WHEN isnan(ozone) THEN NULL ELSE ozone END / 2.0::DOUBLE AS o3_ppb
FROM readings
