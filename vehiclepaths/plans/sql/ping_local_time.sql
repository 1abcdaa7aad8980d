SELECT ping_id, agency_id, ((epoch(wall) - epoch(event_ts)) / 3600)::INT AS utc_offset_hours,
    strftime(wall, '%Y-%m-%d %H:%M:%S') AS local_time, wall::DATE AS service_date,
    wall::DATE <> local_date AS refiled
FROM (SELECT *, timezone('America/Los_Angeles', event_ts) AS wall FROM pings)
