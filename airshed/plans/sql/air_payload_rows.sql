WITH
-- @include polls_decoded
SELECT a.poll_id, s.station_id, a.position, datetime, pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone, aerosol_optical_depth, dust, uv_index FROM arows a JOIN (SELECT poll_id, station_id FROM dec) s USING (poll_id)
