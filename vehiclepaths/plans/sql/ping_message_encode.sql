WITH {{encoded_items}}
SELECT message_key, sent_ts, group_id, dedup_id,
    struct_pack(agency_id, route_id, vehicle_id, run_id, local_iso_date) AS message_attributes, body
FROM encoded_items
