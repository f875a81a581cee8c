SELECT station_id, datetime, temperature_2m, relative_humidity_2m, dew_point_2m, apparent_temperature, precipitation, rain, snowfall, surface_pressure, cloud_cover, windspeed_10m, winddirection_10m, pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone, aerosol_optical_depth, dust, uv_index
FROM readings
WHERE station_id IS NOT NULL
  AND datetime IS NOT NULL
  AND temperature_2m IS NOT NULL AND NOT isnan(temperature_2m)
  AND relative_humidity_2m IS NOT NULL AND NOT isnan(relative_humidity_2m)
  AND dew_point_2m IS NOT NULL AND NOT isnan(dew_point_2m)
  AND apparent_temperature IS NOT NULL AND NOT isnan(apparent_temperature)
  AND precipitation IS NOT NULL AND NOT isnan(precipitation)
  AND rain IS NOT NULL AND NOT isnan(rain)
  AND snowfall IS NOT NULL AND NOT isnan(snowfall)
  AND surface_pressure IS NOT NULL AND NOT isnan(surface_pressure)
  AND cloud_cover IS NOT NULL AND NOT isnan(cloud_cover)
  AND windspeed_10m IS NOT NULL AND NOT isnan(windspeed_10m)
  AND winddirection_10m IS NOT NULL AND NOT isnan(winddirection_10m)
  AND pm10 IS NOT NULL AND NOT isnan(pm10)
  AND pm2_5 IS NOT NULL AND NOT isnan(pm2_5)
  AND carbon_monoxide IS NOT NULL AND NOT isnan(carbon_monoxide)
  AND nitrogen_dioxide IS NOT NULL AND NOT isnan(nitrogen_dioxide)
  AND sulphur_dioxide IS NOT NULL AND NOT isnan(sulphur_dioxide)
  AND ozone IS NOT NULL AND NOT isnan(ozone)
  AND aerosol_optical_depth IS NOT NULL AND NOT isnan(aerosol_optical_depth)
  AND dust IS NOT NULL AND NOT isnan(dust)
  AND uv_index IS NOT NULL AND NOT isnan(uv_index)
