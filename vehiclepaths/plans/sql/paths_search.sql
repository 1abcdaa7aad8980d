WITH {{exported_paths}}
SELECT * EXCLUDE (times) FROM exported_paths WHERE path_id IS NOT NULL
