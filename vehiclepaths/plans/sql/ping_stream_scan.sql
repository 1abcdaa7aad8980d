SELECT agency_id, vehicle_id, route_id, run_id, lng, lat, event_ts, local_date FROM pings
