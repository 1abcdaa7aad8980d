WITH {{vehicle_items}},
objects AS (
    SELECT *, count(*) OVER (PARTITION BY agency_id) AS agency_items FROM raw_items WHERE json_type(item) = 'OBJECT'
)
SELECT agency_id, field.key AS field_name,
    CASE WHEN field.type = 'VARCHAR' THEN 'string' WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(field.type) END AS json_type,
    count(*) AS item_count, count(*) / any_value(agency_items) AS item_share,
    min(fetched_ts) AS first_seen, max(fetched_ts) AS last_seen,
    field.key IN ('id', 'route_id', 'run_id', 'longitude', 'latitude', 'seconds_since_report') AS is_known
FROM objects, json_each(item) field
GROUP BY ALL
