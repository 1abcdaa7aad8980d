-- Leaves out `disk_name`, whose spelling is free.
WITH {{exported_paths}}
SELECT agency_id, local_date, vehicle_id, route_id,
    concat_ws('_', agency_id, local_date, coalesce(vehicle_id, 'ALL'), coalesce(route_id, 'ALL'))
        || '.geojson' AS file_name,
    count(path_id) AS feature_count, coalesce(sum(len(times)), 0)::BIGINT AS point_count,
    min(list_min(times)) AS min_ts, max(list_max(times)) AS max_ts
FROM exported_paths
GROUP BY agency_id, local_date, vehicle_id, route_id
