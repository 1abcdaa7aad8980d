WITH {{spans}}, {{track_points}},
measures AS (
    SELECT path_id, max(ts) - min(ts) AS seconds, sum(step_m) FILTER (step_m / step_s <= 40) AS meters
    FROM track_points GROUP BY path_id
)
SELECT CASE grouping(agency_id, route_id, local_date)
        WHEN 0 THEN 'route_day' WHEN 1 THEN 'route' WHEN 3 THEN 'agency' ELSE 'total' END AS grain,
    agency_id, route_id, local_date, count(*) AS path_count, count(DISTINCT (agency_id, vehicle_id)) AS vehicle_count,
    coalesce(sum(seconds), 0)::BIGINT AS service_s, coalesce(sum(meters), 0) AS distance_m
FROM distinct_spans LEFT JOIN measures USING (path_id)
GROUP BY ROLLUP (agency_id, route_id, local_date)
HAVING path_count > 0
