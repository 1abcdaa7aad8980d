WITH {{clean_pings}}, {{paths_by_gap}}
SELECT agency_id, local_date, count(*) AS path_count, sum(len(coordinates))::BIGINT AS point_count
FROM paths_by_gap WHERE NOT is_last
GROUP BY agency_id, local_date
