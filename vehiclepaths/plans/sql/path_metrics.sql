WITH {{track_points}}
SELECT path_id, count(ts) AS point_count, min(ts) AS start_ts, max(ts) - min(ts) AS duration_s,
    count(*) FILTER (step_m / step_s > 40) AS jump_count,
    coalesce(sum(step_m) FILTER (step_m / step_s <= 40), 0) AS length_m,
    length_m / sum(step_s) FILTER (step_m / step_s <= 40) AS speed_mps,
    min(lng) AS min_lng, min(lat) AS min_lat, max(lng) AS max_lng, max(lat) AS max_lat
FROM archived_paths LEFT JOIN track_points USING (path_id)
GROUP BY path_id
