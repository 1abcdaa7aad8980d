WITH {{route_items}}
SELECT agency_id, route_id, route_name, snapshot_id FROM listed_routes SEMI JOIN newest_catalogs USING (snapshot_id)
UNION ALL
SELECT agency_id, route_id, route_name, NULL FROM routes ANTI JOIN newest_catalogs USING (agency_id)
