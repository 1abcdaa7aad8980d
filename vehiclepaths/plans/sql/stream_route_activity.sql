SELECT agency_id, route_id, window_ts, count(*) AS ping_count, count(DISTINCT vehicle_id) AS vehicle_count
FROM (SELECT *, floor(epoch(event_ts) / 300)::BIGINT * 300 - unnest([0, 300]) AS window_ts FROM pings)
WHERE vehicle_id IS NOT NULL AND route_id IS NOT NULL
GROUP BY agency_id, route_id, window_ts
