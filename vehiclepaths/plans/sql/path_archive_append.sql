WITH {{queued_pings}}, {{tick_outcomes}}
SELECT agency_id, local_date, route_id, count(*) AS path_count, sum(len(coordinates))::BIGINT AS point_count
FROM (SELECT * FROM archived_paths UNION ALL BY NAME SELECT * FROM tick_outcomes WHERE NOT is_open)
GROUP BY ALL
