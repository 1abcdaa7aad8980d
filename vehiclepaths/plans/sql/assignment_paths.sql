WITH {{clean_pings}}, {{assignment_segments}}
SELECT agency_id, vehicle_id, path_no, route_id, run_id,
    timezone('America/Los_Angeles', first(event_ts ORDER BY fetched_ts, ping_id))::DATE AS local_date,
    max(ts) AS latest_ts, path_no = max(path_no) OVER (PARTITION BY agency_id, vehicle_id) AS is_last,
    list(point ORDER BY fetched_ts, ping_id) AS coordinates
FROM assignment_segments
GROUP BY agency_id, vehicle_id, path_no, route_id, run_id
