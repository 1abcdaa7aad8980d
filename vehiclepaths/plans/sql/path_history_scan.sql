SELECT * EXCLUDE (path_id) FROM archived_paths
