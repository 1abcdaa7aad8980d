WITH {{clean_pings}}, {{paths_by_gap}}
SELECT * FROM paths_by_gap
