WITH {{queued_pings}}
SELECT message_id, deliveries, problem, agency_id, vehicle_id, route_id, run_id, local_date,
    point.lng, point.lat, event_ts
FROM checked_messages LEFT JOIN queued_pings USING (message_id)
