WITH {{clean_pings}},
merged AS (
    SELECT agency_id, vehicle_id, false AS is_new, unnest(coordinates) AS point,
        generate_subscripts(coordinates, 1) AS place
    FROM open_paths
    UNION ALL
    SELECT agency_id, vehicle_id, true, point, 0
    FROM clean_pings JOIN open_paths USING (agency_id, vehicle_id, route_id)
    WHERE clean_pings.run_id IS NOT DISTINCT FROM open_paths.run_id AND ts <= latest_ts + 600
)
SELECT agency_id, vehicle_id, route_id, run_id,
    if(first(is_new ORDER BY point.ts, is_new),
        timezone('America/Los_Angeles', to_timestamp(min(point.ts)))::DATE, open_paths.local_date) AS local_date,
    max(point.ts) AS latest_ts, count(*) FILTER (is_new) AS added,
    list(point ORDER BY point.ts, is_new, place) AS coordinates
FROM merged JOIN open_paths USING (agency_id, vehicle_id)
GROUP BY agency_id, vehicle_id, route_id, run_id, open_paths.local_date
