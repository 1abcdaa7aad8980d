export_features AS (
    SELECT *, json_object(
        'type', 'Feature',
        'properties',
        struct_pack(id := vehicle_id, agency_id := agency_id, local_date := local_date, route_id := route_id,
            run_id := coalesce(run_id, 'NONE')),
        'geometry',
        {'type': 'LineString', 'coordinates': [json_array(p.lng, p.lat, p.alt, p.ts) FOR p IN coordinates]}
    )::VARCHAR AS feature
    FROM paths
)
