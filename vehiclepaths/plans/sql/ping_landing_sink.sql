WITH {{vehicle_items}}
SELECT agency_id, make_timestamp(header_s * 1000000)::DATE AS local_date, count(*) AS line_count,
    count(lng + lat) FILTER (vehicle_id IS NOT NULL AND route_id IS NOT NULL) AS complete_pings,
    to_timestamp(min(header_s - trunc(age))) AS first_event_ts,
    to_timestamp(max(header_s - trunc(age))) AS last_event_ts
FROM items
WHERE admitted AND header_s IS NOT NULL AND age IS NOT NULL
GROUP BY ALL
