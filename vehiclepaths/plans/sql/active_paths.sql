SELECT * FROM open_paths
WHERE agency_id IN (SELECT agency_id FROM read_requests WHERE coalesce(iso_date, '') = '')
