WITH {{vehicle_items}}
SELECT snapshot_id, seq, agency_id, vehicle_id, route_id, run_id, lng, lat,
    to_timestamp(coalesce(header_s, floor(epoch(fetched_ts))) - trunc(age)) AS event_ts,
    timezone('America/Los_Angeles', event_ts)::DATE AS local_date
FROM usable_items
