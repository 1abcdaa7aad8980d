WITH {{track_points}},
tiled AS (
    SELECT path_id, ts, least(floor((lng + 180) / 360 * 16384), 16383)::INT AS tile_x,
        floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * 16384)::INT AS tile_y
    FROM track_points WHERE abs(lat) <= 85
)
SELECT path_id, min(ts) AS enter_ts, max(ts) AS exit_ts, tile_x, tile_y, count(*) AS point_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY path_id ORDER BY ts)
        - row_number() OVER (PARTITION BY path_id, tile_x, tile_y ORDER BY ts) AS visit
    FROM tiled
)
GROUP BY path_id, tile_x, tile_y, visit
