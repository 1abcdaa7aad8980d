WITH paths AS (SELECT * FROM archived_paths), {{export_features}}, {{exported_paths}}
SELECT agency_id, local_date, vehicle_id, route_id, count(path_id) AS feature_count,
    coalesce(sum(len(times)), 0)::BIGINT AS point_count,
    concat('{"type":"FeatureCollection","features":[', string_agg(feature, ',' ORDER BY feature), ']}') AS geojson
FROM exported_paths LEFT JOIN (SELECT path_id, feature FROM export_features) USING (path_id)
GROUP BY agency_id, local_date, vehicle_id, route_id
