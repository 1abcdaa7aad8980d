map_features AS (
    SELECT *, json_object(
        'type', 'Feature',
        'properties', struct_pack(agency_id, route_id, vehicle_id, run_id, local_iso_date),
        'geometry', {'type': 'LineString', 'coordinates': [json_array(p.lng, p.lat, 0.0, p.ts) FOR p IN drawn]}
    )::VARCHAR AS feature
    FROM (
        SELECT * REPLACE (coalesce(run_id, 'NONE') AS run_id), local_date::VARCHAR AS local_iso_date,
            [p FOR p IN coordinates IF p.lng <> 0 AND p.lat <> 0] AS drawn
        FROM (SELECT * FROM archived_paths UNION ALL BY NAME SELECT * FROM open_paths)
    )
    WHERE len(drawn) >= 3
)
