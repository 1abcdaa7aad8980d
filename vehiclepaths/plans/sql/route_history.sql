WITH {{route_items}},
versions AS (
    SELECT snapshot_id, fetched_ts, row_number() OVER in_time AS version_no,
        lead(fetched_ts) OVER in_time AS next_ts, lead(snapshot_id) OVER in_time AS next_id
    FROM (SELECT agency_id, fetched_ts, max(snapshot_id) AS snapshot_id FROM catalogs GROUP BY ALL)
    WINDOW in_time AS (PARTITION BY agency_id ORDER BY fetched_ts)
),
stretches AS (
    SELECT agency_id, route_id, route_name, min(fetched_ts) AS valid_from,
        last(next_ts ORDER BY fetched_ts) AS valid_to, last(next_id ORDER BY fetched_ts) AS snapshot_id
    FROM (
        SELECT *, version_no
            - row_number() OVER (PARTITION BY agency_id, route_id, route_name ORDER BY version_no) AS stretch
        FROM listed_routes JOIN versions USING (snapshot_id)
    )
    GROUP BY agency_id, route_id, route_name, stretch
)
SELECT agency_id, route_id, valid_from, valid_to, stretches.route_name,
    CASE WHEN seq IS NOT NULL THEN 'renamed' WHEN valid_to IS NOT NULL THEN 'removed' END AS ended_by
FROM stretches LEFT JOIN listed_routes USING (agency_id, route_id, snapshot_id)
