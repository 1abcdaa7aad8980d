WITH {{vehicle_items}}
SELECT snapshot_id, seq, agency_id, vehicle_id, route_id, run_id, lng, lat FROM usable_items
