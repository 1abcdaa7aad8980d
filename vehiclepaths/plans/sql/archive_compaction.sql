WITH {{track_points}},
kept AS (
    SELECT min(path_id) AS path_id, count(*) AS copies
    FROM archived_paths GROUP BY agency_id, vehicle_id, route_id, run_id, coordinates
),
tracks AS (
    SELECT path_id, agency_id, vehicle_id, route_id, run_id, local_date, max(ts) AS latest_ts,
        timezone('America/Los_Angeles', to_timestamp(min(ts)))::DATE AS true_date,
        list(point ORDER BY ts) AS coordinates
    FROM track_points GROUP BY path_id, agency_id, vehicle_id, route_id, run_id, local_date
)
SELECT path_id, agency_id, vehicle_id, route_id, run_id, true_date AS local_date,
    true_date <> tracks.local_date AS moved, copies, latest_ts, coordinates
FROM tracks JOIN kept USING (path_id)
