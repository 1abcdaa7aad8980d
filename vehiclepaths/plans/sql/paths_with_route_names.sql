WITH {{route_items}},
in_force AS (
    SELECT path_id, route_id, last(snapshot_id ORDER BY fetched_ts, snapshot_id) AS snapshot_id
    FROM archived_paths paths
    LEFT JOIN catalogs ON catalogs.agency_id = paths.agency_id AND fetched_ts <= to_timestamp(latest_ts)
    GROUP BY path_id, route_id
)
SELECT path_id, snapshot_id, seq IS NOT NULL AS listed, route_name
FROM in_force LEFT JOIN listed_routes USING (snapshot_id, route_id)
