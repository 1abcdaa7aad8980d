WITH {{reports}}
SELECT agency_id, vehicle_id, ping_id, event_ts, route_id, run_id, lng, lat, route_name,
    ts + 600 > max(ts) OVER () AS is_live
FROM reports LEFT JOIN routes USING (agency_id, route_id)
QUALIFY ts = max(ts) OVER (PARTITION BY agency_id, vehicle_id)
