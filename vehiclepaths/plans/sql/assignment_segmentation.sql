WITH {{clean_pings}}, {{assignment_segments}}
SELECT ping_id, agency_id, vehicle_id, route_id, run_id, path_no,
    path_no = max(path_no) OVER (PARTITION BY agency_id, vehicle_id) AS is_last
FROM assignment_segments
