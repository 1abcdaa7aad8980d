WITH {{vehicle_items}}
SELECT snapshot_id, seq, agency_id, vehicle_id, route_id, run_id, lng, lat, age AS seconds_since_report, problem
FROM items
