{{stored_points}},
ordered_points AS (
    SELECT *, (row_number() OVER track)::INT AS point_no, lag(point) OVER track AS previous
    FROM (
        SELECT * FROM stored_points WHERE is_plausible
        QUALIFY row_number() OVER (PARTITION BY path_id, ts ORDER BY place) = 1
    )
    WINDOW track AS (PARTITION BY path_id ORDER BY ts)
),
track_points AS (
    SELECT *, ts - previous.ts AS step_s,
        2 * 6371000 * asin(sqrt(
            sin(radians(lat - previous.lat) / 2) ^ 2
            + cos(radians(previous.lat)) * cos(radians(lat)) * sin(radians(lng - previous.lng) / 2) ^ 2
        )) AS step_m
    FROM ordered_points
)
