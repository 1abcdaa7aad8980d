checked_messages AS (
    SELECT *,
        CASE
            WHEN numbers IS NULL OR len(numbers) <> 3 OR list_count(numbers) <> 3 THEN 'bad_body'
            WHEN attributes.agency_id || attributes.route_id || attributes.vehicle_id || attributes.run_id
                || attributes.local_iso_date IS NULL THEN 'missing_attribute'
            WHEN NOT regexp_full_match(attributes.local_iso_date, '\d{4}-\d\d-\d\d')
                OR try_cast(attributes.local_iso_date AS DATE) IS NULL THEN 'bad_date'
        END AS problem
    FROM (
        SELECT message_id, sent_ts, message_attributes AS attributes, count(*) AS deliveries,
            try_cast(json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]')::VARCHAR[] AS DOUBLE[]) AS numbers
        FROM ping_messages
        GROUP BY message_id, sent_ts, message_attributes, body
    )
),
queued_pings AS (
    SELECT message_id, sent_ts, attributes.agency_id, attributes.vehicle_id, attributes.route_id,
        nullif(attributes.run_id, 'NONE') AS run_id, attributes.local_iso_date::DATE AS local_date,
        {'lng': numbers[1], 'lat': numbers[2], 'alt': 0::DOUBLE, 'ts': trunc(numbers[3])::BIGINT} AS point,
        make_timestamptz(round(numbers[3] * 1e6)::BIGINT) AS event_ts,
        floor(epoch(sent_ts) / 60)::BIGINT * 60 + 60 AS now
    FROM checked_messages
    WHERE problem IS NULL
),
last_ticks AS (SELECT agency_id, max(now) AS last_now FROM queued_pings GROUP BY agency_id)
