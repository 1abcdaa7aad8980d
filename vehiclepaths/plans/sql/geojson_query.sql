WITH {{map_features}},
asked AS (
    SELECT DISTINCT agency_id, nullif(iso_date, '') AS iso_date,
        CASE WHEN iso_date <> '' THEN nullif(route_id, '') END AS route_id
    FROM read_requests
),
candidates AS (
    SELECT map_features.*, routes.route_id IS NOT NULL AS is_catalogued
    FROM map_features LEFT JOIN routes USING (agency_id, route_id)
)
SELECT asked.*, count(feature) AS feature_count, coalesce(sum(len(drawn)), 0)::BIGINT AS point_count,
    concat('{"type":"FeatureCollection","features":[', string_agg(feature, ',' ORDER BY feature), ']}') AS geojson
FROM asked LEFT JOIN candidates ON candidates.agency_id = asked.agency_id AND CASE
    WHEN iso_date IS NULL THEN path_id IS NULL
    ELSE path_id IS NOT NULL AND iso_date = local_iso_date
        AND coalesce(asked.route_id = candidates.route_id, is_catalogued)
END
GROUP BY asked.agency_id, asked.iso_date, asked.route_id
