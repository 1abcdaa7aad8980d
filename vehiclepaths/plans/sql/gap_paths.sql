WITH {{clean_pings}}, {{paths_by_gap}}
SELECT agency_id, vehicle_id, route_id, run_id, first_ts, latest_ts, local_date, is_last AS is_open, coordinates
FROM paths_by_gap
