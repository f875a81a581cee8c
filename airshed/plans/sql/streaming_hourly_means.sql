SELECT station_id, date_trunc('hour', datetime) AS hour, count(*) AS rows,
       avg(CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END) AS pm2_5_mean,
       max(CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END) AS pm2_5_max
FROM readings GROUP BY ALL
