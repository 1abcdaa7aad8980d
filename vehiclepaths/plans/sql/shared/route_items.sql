catalogs AS (
    SELECT snapshot_id, agency_id, fetched_ts, json_extract(document, '$.items[*]') AS items
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM route_snapshots)
    WHERE json_type(document) = 'OBJECT' AND coalesce(json_type(document, '$.items'), 'ARRAY') = 'ARRAY'
),
newest_catalogs AS (
    SELECT * FROM catalogs
    QUALIFY row_number() OVER (PARTITION BY agency_id ORDER BY fetched_ts DESC, snapshot_id DESC) = 1
),
route_items AS (
    SELECT snapshot_id, seq, agency_id, item ->> 'id' AS route_id, item ->> 'display_name' AS route_name
    FROM (SELECT *, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS seq FROM catalogs)
    WHERE (item ->> 'id') IS NOT NULL
),
listed_routes AS (
    SELECT * FROM route_items
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, route_id ORDER BY seq DESC) = 1
)
