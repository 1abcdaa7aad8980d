SELECT agency_id, route_id,
    CASE WHEN count(routes.route_id) = 0 THEN 'uncatalogued' WHEN count(path_id) = 0 THEN 'unserved'
        ELSE 'served' END AS status,
    route_name, count(path_id) AS path_count,
    count(*) FILTER (len([p FOR p IN coordinates IF p.lng <> 0 AND p.lat <> 0]) >= 3) AS drawable_paths,
    count(DISTINCT local_date) AS service_days, max(local_date) AS last_date
FROM routes FULL JOIN archived_paths USING (agency_id, route_id)
GROUP BY ALL
