WITH {{clean_pings}}, {{paths_by_gap}}
SELECT agency_id, vehicle_id, route_id, run_id, ts, lng, lat, path_no,
    path_no = max(path_no) OVER (PARTITION BY agency_id, vehicle_id, route_id, run_id) AS is_last
FROM gap_segments
