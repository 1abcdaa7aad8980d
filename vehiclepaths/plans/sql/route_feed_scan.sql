WITH {{route_items}}
SELECT * FROM route_items
