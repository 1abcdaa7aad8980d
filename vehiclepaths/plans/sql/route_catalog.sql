WITH {{route_items}}
SELECT agency_id, route_id, route_name FROM listed_routes SEMI JOIN newest_catalogs USING (snapshot_id)
