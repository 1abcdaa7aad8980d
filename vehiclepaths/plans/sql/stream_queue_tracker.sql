WITH {{tracked_paths}}
SELECT * EXCLUDE (path_no, status), status = 'open' AS is_open FROM tracked_paths
