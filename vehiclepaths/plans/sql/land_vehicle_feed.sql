-- Leaves out `line`, whose member order and number spelling are free.
WITH {{vehicle_items}}
SELECT snapshot_id, seq, agency_id, make_timestamp(header_s * 1000000)::DATE AS local_date, vehicle_id,
    header_s - trunc(age)::BIGINT AS event_ts
FROM items
WHERE admitted AND header_s IS NOT NULL AND age IS NOT NULL
