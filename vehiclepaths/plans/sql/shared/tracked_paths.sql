{{queued_pings}},
pieces AS (
    SELECT agency_id, vehicle_id, route_id, run_id, local_date, coordinates, 0 AS now FROM open_paths
    UNION ALL
    SELECT agency_id, vehicle_id, route_id, run_id, local_date, [point], now FROM queued_pings
    QUALIFY row_number() OVER (PARTITION BY agency_id, vehicle_id, now ORDER BY sent_ts DESC, message_id DESC) = 1
        AND (point.lng <> 0 OR point.lat <> 0)
),
numbered AS (
    SELECT *, sum((NOT continues)::INT) OVER (PARTITION BY agency_id, vehicle_id ORDER BY now)::INT AS path_no
    FROM (
        SELECT *,
            route_id IS NOT DISTINCT FROM lag(route_id) OVER ticks
                AND run_id IS NOT DISTINCT FROM lag(run_id) OVER ticks
                AND lag(coordinates[-1].ts) OVER ticks + 600 > now AS continues
        FROM pieces
        WINDOW ticks AS (PARTITION BY agency_id, vehicle_id ORDER BY now)
    )
),
paths AS (
    SELECT agency_id, vehicle_id, path_no, route_id, run_id, arg_min(local_date, now) AS local_date,
        flatten(list(coordinates ORDER BY now)) AS coordinates, max(now) AS extended_at
    FROM numbered GROUP BY agency_id, vehicle_id, path_no, route_id, run_id
),
tracked_paths AS (
    SELECT agency_id, vehicle_id, path_no, route_id, run_id, local_date,
        if(path_no = max(path_no) OVER (PARTITION BY agency_id, vehicle_id)
            AND (last_now IS NULL OR extended_at = last_now OR coordinates[-1].ts + 600 > last_now),
            'open', 'finished') AS status,
        coordinates
    FROM paths LEFT JOIN last_ticks USING (agency_id)
)
