WITH {{track_points}},
positions AS (
    SELECT agency_id, vehicle_id, ts AS frame_ts, path_id, lng, lat, false AS interpolated
    FROM track_points WHERE ts % 60 = 0
    UNION ALL
    SELECT agency_id, vehicle_id, frame_ts, path_id,
        previous.lng + (lng - previous.lng) * (frame_ts - previous.ts) / step_s,
        previous.lat + (lat - previous.lat) * (frame_ts - previous.ts) / step_s, true
    FROM (
        SELECT *, unnest(range(previous.ts // 60 * 60 + 60, ts, 60)) AS frame_ts
        FROM track_points WHERE step_s <= 600
    )
)
SELECT * FROM positions QUALIFY path_id = min(path_id) OVER (PARTITION BY agency_id, vehicle_id, frame_ts)
