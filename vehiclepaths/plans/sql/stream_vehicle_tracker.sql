WITH {{clean_pings}},
numbered AS (
    SELECT *, max(ts) OVER () - 5 AS clock,
        sum((NOT continues)::INT) OVER (PARTITION BY agency_id, vehicle_id ORDER BY ts, fetched_ts, ping_id) AS path_no
    FROM (
        SELECT *,
            route_id IS NOT DISTINCT FROM lag(route_id) OVER in_time
                AND run_id IS NOT DISTINCT FROM lag(run_id) OVER in_time
                AND ts < lag(ts) OVER in_time + 600 AS continues
        FROM complete_pings
        WHERE lng <> 0 OR lat <> 0
        WINDOW in_time AS (PARTITION BY agency_id, vehicle_id ORDER BY ts, fetched_ts, ping_id)
    )
)
SELECT first(ping_id ORDER BY ts, fetched_ts, ping_id) AS first_ping_id, agency_id, vehicle_id, route_id, run_id,
    timezone('America/Los_Angeles', min(event_ts))::DATE AS local_date, max(ts) AS latest_ts,
    list(point ORDER BY ts, fetched_ts, ping_id) AS coordinates
FROM numbered
GROUP BY agency_id, vehicle_id, route_id, run_id, path_no, clock
QUALIFY path_no < max(path_no) OVER (PARTITION BY agency_id, vehicle_id) OR latest_ts + 600 <= clock
