SELECT agency_id, route_id, local_date, agency_id || '$' || route_id AS pk, 'paths$' || local_date AS sk,
    list(path_id ORDER BY latest_ts, path_id) AS path_ids, sum(len(coordinates))::BIGINT AS point_count,
    count(DISTINCT vehicle_id) AS vehicle_count
FROM archived_paths
GROUP BY agency_id, route_id, local_date
