WITH sightings AS (
    SELECT agency_id, vehicle_id, fetched_ts, last(route_id ORDER BY ping_id) AS route_id
    FROM pings WHERE vehicle_id IS NOT NULL
    GROUP BY agency_id, vehicle_id, fetched_ts
)
SELECT agency_id, vehicle_id, fetched_ts AS last_seen_ts,
    lead(fetched_ts) OVER (PARTITION BY agency_id, vehicle_id ORDER BY fetched_ts) AS returned_ts, route_id
FROM sightings
QUALIFY coalesce(epoch(returned_ts), max(epoch(fetched_ts)) OVER () - 5) >= epoch(fetched_ts) + 600
