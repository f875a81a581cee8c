-- @include serve_lags
, th AS (
  SELECT station_id, date_trunc('hour', datetime) AS datetime,
         CAST(sum(CAST(round(aqi * 10) AS BIGINT)) AS DOUBLE) / (count(*) * 10.0::DOUBLE) AS aqi
  FROM serve_lags GROUP BY ALL
),
tspan AS (SELECT station_id, min(datetime) AS t0, max(datetime) AS t1 FROM th GROUP BY station_id),
thours AS (SELECT station_id, unnest(generate_series(t0, t1, INTERVAL 1 HOUR)) AS datetime FROM tspan),
tgrid AS (
  SELECT g.station_id, g.datetime, th.aqi FROM thours g LEFT JOIN th ON g.station_id = th.station_id AND g.datetime = th.datetime
),
ip AS (
  SELECT *, datediff('hour', TIMESTAMP '1970-01-01', datetime) AS hh,
         last_value(CASE WHEN aqi IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wa AS pt_aqi,
         last_value(aqi IGNORE NULLS) OVER wa AS pv_aqi,
         first_value(CASE WHEN aqi IS NOT NULL THEN datediff('hour', TIMESTAMP '1970-01-01', datetime) END IGNORE NULLS) OVER wd AS nt_aqi,
         first_value(aqi IGNORE NULLS) OVER wd AS nv_aqi
  FROM tgrid
  WINDOW wa AS (PARTITION BY station_id ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wd AS (PARTITION BY station_id ORDER BY datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
tfilled AS (SELECT station_id, datetime, CASE WHEN aqi IS NOT NULL THEN aqi
              WHEN pv_aqi IS NOT NULL AND nv_aqi IS NOT NULL THEN pv_aqi + (nv_aqi - pv_aqi) * (CAST(hh - pt_aqi AS DOUBLE) / CAST(nt_aqi - pt_aqi AS DOUBLE))
              WHEN pv_aqi IS NOT NULL THEN pv_aqi END AS aqi FROM ip),
trend AS (
  SELECT station_id, datetime, aqi,
         CASE WHEN count(aqi) OVER w = 24 THEN avg(aqi) OVER w END AS aqi_roll
  FROM tfilled
  WINDOW w AS (PARTITION BY station_id ORDER BY datetime ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
)
