SELECT * EXCLUDE (path_id) FROM archived_paths paths
SEMI JOIN read_requests asked
    ON asked.agency_id = paths.agency_id AND iso_date = local_date::VARCHAR
    AND nullif(asked.route_id, '') = paths.route_id
