WITH {{track_points}}
SELECT path_id, point_no, ts, lng, lat, step_s, step_m, step_m / step_s AS speed_mps,
    sum(coalesce(step_m, 0)) OVER (PARTITION BY path_id ORDER BY ts) AS along_m
FROM track_points
