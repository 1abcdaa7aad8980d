exported_paths AS (
    SELECT orders.*, path_id, [point.ts FOR point IN coordinates] AS times
    FROM (SELECT DISTINCT agency_id, local_date, vehicle_id, route_id FROM export_requests) orders
    LEFT JOIN archived_paths paths
        ON paths.agency_id = orders.agency_id AND paths.local_date = orders.local_date
        AND paths.vehicle_id = coalesce(orders.vehicle_id, paths.vehicle_id)
        AND paths.route_id = coalesce(orders.route_id, paths.route_id)
)
