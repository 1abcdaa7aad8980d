stored_points AS (
    SELECT * EXCLUDE (coordinates), point.lng, point.lat, point.ts,
        point.lng <> 0 AND point.lat <> 0 AND abs(point.lng) <= 180 AND abs(point.lat) <= 90 AS is_plausible
    FROM (SELECT *, unnest(coordinates) AS point, generate_subscripts(coordinates, 1) AS place FROM archived_paths)
)
