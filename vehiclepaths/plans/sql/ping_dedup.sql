WITH {{clean_pings}}
SELECT ping_id, agency_id, vehicle_id, route_id, run_id, event_ts, lng, lat, copies FROM clean_pings
