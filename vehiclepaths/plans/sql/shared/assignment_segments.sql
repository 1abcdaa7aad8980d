assignment_segments AS (
    SELECT *, sum((NOT continues)::INT)
        OVER (PARTITION BY agency_id, vehicle_id ORDER BY fetched_ts, ping_id)::INT AS path_no
    FROM (
        SELECT *,
            route_id IS NOT DISTINCT FROM lag(route_id) OVER arrival
                AND run_id IS NOT DISTINCT FROM lag(run_id) OVER arrival
                AND epoch(fetched_ts) < lag(ts) OVER arrival + 600 AS continues
        FROM complete_pings
        WHERE lng <> 0 OR lat <> 0
        WINDOW arrival AS (PARTITION BY agency_id, vehicle_id ORDER BY fetched_ts, ping_id)
    )
)
