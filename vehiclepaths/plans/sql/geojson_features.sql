WITH {{map_features}}
SELECT path_id, agency_id, route_id, vehicle_id, run_id, local_iso_date,
    len(coordinates) - len(drawn) AS dropped_points, [[p.lng, p.lat, 0, p.ts] FOR p IN drawn] AS positions, feature
FROM map_features WHERE path_id IS NOT NULL
