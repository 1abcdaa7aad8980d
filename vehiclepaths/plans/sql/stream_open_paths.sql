WITH {{clean_pings}}, {{paths_by_gap}}
SELECT * EXCLUDE (path_no, is_last) FROM paths_by_gap WHERE is_last
