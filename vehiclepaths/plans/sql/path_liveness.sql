WITH {{queued_pings}}
SELECT agency_id, vehicle_id, last_now AS now, coordinates[-1].ts + 600 > last_now AS is_alive
FROM open_paths LEFT JOIN last_ticks USING (agency_id)
