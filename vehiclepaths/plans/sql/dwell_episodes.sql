WITH {{track_points}}
SELECT path_id, min(ts) AS start_ts, max(ts) - min(ts) AS duration_s, count(*) AS point_count,
    avg(lng) AS lng, avg(lat) AS lat
FROM (
    SELECT *, count(*) FILTER (step_m > 30 OR step_s > 600) OVER (PARTITION BY path_id ORDER BY ts) AS episode
    FROM track_points
)
GROUP BY path_id, episode
HAVING duration_s >= 120
