WITH {{clean_pings}}
SELECT agency_id, vehicle_id, floor(ts / 60)::BIGINT AS bucket_no, ping_id, route_id, run_id, event_ts, lng, lat
FROM complete_pings
QUALIFY row_number() OVER (PARTITION BY agency_id, vehicle_id, bucket_no ORDER BY fetched_ts, ping_id) = 1
    AND (lng <> 0 OR lat <> 0)
