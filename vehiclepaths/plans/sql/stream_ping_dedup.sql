-- States the keys only, since any copy from a report's first batch may supply the rest.
WITH {{clean_pings}}
SELECT DISTINCT agency_id, vehicle_id, route_id, run_id, event_ts FROM complete_pings
