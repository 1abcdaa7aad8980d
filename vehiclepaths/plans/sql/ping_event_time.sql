WITH {{vehicle_items}}
SELECT snapshot_id, seq, make_timestamptz(event_us) AS poller_event_ts,
    to_timestamp(header_s - trunc(age)) AS server_event_ts
FROM usable_items
