WITH timely AS (
    SELECT *, epoch(event_ts)::BIGINT AS ts
    FROM pings
    WHERE vehicle_id IS NOT NULL AND route_id IS NOT NULL AND lng IS NOT NULL AND lat IS NOT NULL
        AND abs(epoch(fetched_ts) - epoch(event_ts)) < 1800
),
clean_pings AS (
    SELECT *, {'lng': lng, 'lat': lat, 'alt': 0::DOUBLE, 'ts': ts} AS point
    FROM timely
    QUALIFY lng <> 0 AND lat <> 0 AND 1 = row_number() OVER (
        PARTITION BY agency_id, vehicle_id, route_id, run_id, ts ORDER BY fetched_ts, ping_id
    )
),
{{paths_by_gap}}
SELECT * EXCLUDE (path_no, is_last) FROM paths_by_gap WHERE latest_ts + 600 <= (SELECT max(ts) - 3600 FROM timely)
