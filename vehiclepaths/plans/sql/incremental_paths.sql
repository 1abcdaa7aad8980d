WITH {{clean_pings}},
arrivals AS (
    SELECT agency_id, vehicle_id, route_id, run_id, 0 AS new_points, len(coordinates) AS stored_points,
        list_min([point.ts FOR point IN coordinates]) AS first_ts, latest_ts AS ts
    FROM open_paths
    UNION ALL
    SELECT agency_id, vehicle_id, route_id, run_id, 1, 0, ts, ts FROM clean_pings
),
numbered AS (
    SELECT *, sum(coalesce(ts > reached + 600, true)::INT)
        OVER (PARTITION BY agency_id, vehicle_id, route_id, run_id ORDER BY new_points, ts)::INT AS path_no
    FROM (
        SELECT *, max(ts) OVER (
            PARTITION BY agency_id, vehicle_id, route_id, run_id ORDER BY new_points, ts
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reached
        FROM arrivals
    )
)
SELECT agency_id, vehicle_id, route_id, run_id, path_no, min(first_ts) AS first_ts, max(ts) AS latest_ts,
    sum(stored_points)::BIGINT AS stored_points, sum(new_points)::BIGINT AS new_points,
    path_no = max(path_no) OVER (PARTITION BY agency_id, vehicle_id, route_id, run_id) AS is_open
FROM numbered
GROUP BY agency_id, vehicle_id, route_id, run_id, path_no
