SELECT * EXCLUDE (path_id) FROM archived_paths paths
SEMI JOIN routes USING (agency_id, route_id)
SEMI JOIN read_requests asked
    ON asked.agency_id = paths.agency_id AND iso_date = local_date::VARCHAR AND coalesce(asked.route_id, '') = ''
