SELECT snapshot_id, agency_id, agency_id IN (SELECT agency_id FROM agencies) AS admitted FROM vehicle_snapshots
