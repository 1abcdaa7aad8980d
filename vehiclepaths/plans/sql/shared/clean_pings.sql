complete_pings AS (
    SELECT *, epoch(event_ts)::BIGINT AS ts,
        {'lng': lng, 'lat': lat, 'alt': 0::DOUBLE, 'ts': epoch(event_ts)::BIGINT} AS point
    FROM pings
    WHERE vehicle_id IS NOT NULL AND route_id IS NOT NULL AND lng IS NOT NULL AND lat IS NOT NULL
),
first_copies AS (
    SELECT *, count(*) OVER report AS copies
    FROM complete_pings
    WINDOW report AS (PARTITION BY agency_id, vehicle_id, route_id, run_id, ts)
    QUALIFY row_number() OVER (report ORDER BY fetched_ts, ping_id) = 1
),
clean_pings AS (SELECT * FROM first_copies WHERE lng <> 0 AND lat <> 0)
