responses AS (
    SELECT *,
        agency_id IN (SELECT agency_id FROM agencies) AS admitted,
        coalesce(json_type(document) = 'OBJECT', false) AS is_object,
        coalesce(json_type(document, '$.items') = 'ARRAY', false) AS has_items,
        epoch(try_strptime(
            regexp_extract(date_header, '^[A-Z][a-z]{2}, \d{1,2} [A-Z][a-z]{2} \d{4} \d\d:\d\d:\d\d GMT$'),
            '%a, %d %b %Y %H:%M:%S GMT'
        ))::BIGINT AS header_s
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM vehicle_snapshots)
),
raw_items AS (
    SELECT snapshot_id, agency_id, fetched_ts, admitted, header_s,
        unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS seq
    FROM (SELECT *, json_extract(document, '$.items[*]') AS items FROM responses WHERE has_items)
),
items AS (
    SELECT *,
        item ->> 'id' AS vehicle_id, item ->> 'route_id' AS route_id, item ->> 'run_id' AS run_id,
        try_cast((item -> 'longitude')::VARCHAR AS DOUBLE) AS lng,
        try_cast((item -> 'latitude')::VARCHAR AS DOUBLE) AS lat,
        try_cast((item -> 'seconds_since_report')::VARCHAR AS DOUBLE) AS age,
        CASE
            WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
            WHEN age IS NULL THEN 'bad_age'
            WHEN vehicle_id IS NULL THEN 'no_vehicle'
            WHEN route_id IS NULL THEN 'no_route'
            WHEN lng IS NULL OR lat IS NULL THEN 'bad_position'
        END AS problem
    FROM raw_items
),
usable_items AS (
    SELECT *, epoch_us(fetched_ts) - round(age * 1e6)::BIGINT AS event_us
    FROM items
    WHERE admitted AND vehicle_id IS NOT NULL AND route_id IS NOT NULL AND lng + lat + age IS NOT NULL
)
