SELECT path_id, len(coordinates) - len(positions) AS dropped_points, positions
FROM (
    SELECT *, [[p.lng, p.lat, 0, p.ts] FOR p IN coordinates IF p.lng <> 0 AND p.lat <> 0] AS positions
    FROM archived_paths
)
