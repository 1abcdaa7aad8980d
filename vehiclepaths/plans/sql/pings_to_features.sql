WITH {{clean_pings}}, {{paths_by_gap}}, paths AS (SELECT * FROM paths_by_gap), {{export_features}}
SELECT agency_id, vehicle_id, route_id, run_id, local_date, first_ts, latest_ts, feature FROM export_features
