gap_segments AS (
    SELECT *, sum(coalesce(gap > 600, true)::INT)
        OVER (PARTITION BY agency_id, vehicle_id, route_id, run_id ORDER BY ts)::INT AS path_no
    FROM (
        SELECT *, ts - lag(ts) OVER (PARTITION BY agency_id, vehicle_id, route_id, run_id ORDER BY ts) AS gap
        FROM clean_pings
    )
),
paths_by_gap AS (
    SELECT agency_id, vehicle_id, route_id, run_id, path_no,
        path_no = max(path_no) OVER (PARTITION BY agency_id, vehicle_id, route_id, run_id) AS is_last,
        min(ts) AS first_ts, max(ts) AS latest_ts, arg_min(local_date, ts) AS local_date,
        list(point ORDER BY ts) AS coordinates
    FROM gap_segments
    GROUP BY agency_id, vehicle_id, route_id, run_id, path_no
)
