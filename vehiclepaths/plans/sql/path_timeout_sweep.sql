WITH {{clean_pings}},
gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY agency_id, vehicle_id, route_id, run_id ORDER BY ts) AS gap
    FROM clean_pings
),
paths AS (
    SELECT agency_id, timeout_s, count(*) AS points, max(ts) - min(ts) AS seconds
    FROM (
        SELECT *, count(*) FILTER (gap > timeout_s)
            OVER (PARTITION BY timeout_s, agency_id, vehicle_id, route_id, run_id ORDER BY ts) AS path_no
        FROM (SELECT *, unnest([120, 300, 600, 1200, 1800]) AS timeout_s FROM gaps)
    )
    GROUP BY timeout_s, agency_id, vehicle_id, route_id, run_id, path_no
)
SELECT agency_id, timeout_s, count(*) AS path_count, count(*) FILTER (points >= 3) AS drawable_paths,
    sum(if(points < 3, points, 0))::BIGINT AS hidden_points, max(seconds) AS longest_s
FROM paths
GROUP BY agency_id, timeout_s
