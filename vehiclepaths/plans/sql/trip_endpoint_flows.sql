WITH {{spans}}, {{track_points}},
trips AS (
    SELECT agency_id, route_id, max(ts) - min(ts) AS seconds,
        floor(100 * arg_min(lng, ts))::INT AS from_x, floor(100 * arg_min(lat, ts))::INT AS from_y,
        floor(100 * arg_max(lng, ts))::INT AS to_x, floor(100 * arg_max(lat, ts))::INT AS to_y
    FROM track_points SEMI JOIN distinct_spans USING (path_id)
    GROUP BY path_id, agency_id, route_id HAVING count(*) >= 3
)
SELECT agency_id, route_id, from_x, from_y, to_x, to_y, count(*) AS path_count,
    count(*) / sum(count(*)) OVER (PARTITION BY agency_id, route_id) AS route_share, avg(seconds) AS mean_duration_s
FROM trips
GROUP BY agency_id, route_id, from_x, from_y, to_x, to_y
