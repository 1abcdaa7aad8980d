WITH {{tracked_paths}}
SELECT * FROM tracked_paths
