{{vehicle_items}},
encoded_items AS (
    SELECT snapshot_id, seq, (snapshot_id::HUGEINT * 10000000000 + seq)::VARCHAR AS message_key,
        fetched_ts AS sent_ts, agency_id AS group_id,
        concat_ws(':', agency_id, vehicle_id, event_us // 60000000) AS dedup_id,
        agency_id, route_id, vehicle_id, coalesce(run_id, 'NONE') AS run_id,
        timezone('America/Los_Angeles', make_timestamptz(event_us))::DATE::VARCHAR AS local_iso_date,
        make_timestamptz(event_us) AS event_ts,
        printf('[%s,%s,%d.%06d]', lng::VARCHAR, lat::VARCHAR, event_us // 1000000, event_us % 1000000) AS body
    FROM usable_items
)
