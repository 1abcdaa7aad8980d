reports AS (
    SELECT *, epoch(event_ts)::BIGINT AS ts, {'lng': lng, 'lat': lat, 'ts': epoch(event_ts)::BIGINT} AS point
    FROM pings
    WHERE vehicle_id IS NOT NULL AND route_id IS NOT NULL
        AND lng <> 0 AND lat <> 0 AND abs(lng) <= 180 AND abs(lat) <= 90
    QUALIFY row_number() OVER (PARTITION BY agency_id, vehicle_id, event_ts ORDER BY fetched_ts, ping_id) = 1
)
