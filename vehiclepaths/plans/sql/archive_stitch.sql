WITH {{spans}}, {{stored_points}},
numbered AS (
    SELECT *, count(*) FILTER (start_ts > reached + 600)
        OVER (PARTITION BY agency_id, vehicle_id, route_id, run_id ORDER BY start_ts, path_id) AS trip_no
    FROM (
        SELECT *, max(end_ts) OVER (
            PARTITION BY agency_id, vehicle_id, route_id, run_id ORDER BY start_ts, path_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reached
        FROM spans
    )
),
members AS (
    SELECT path_id, first_value(path_id) OVER (trip ORDER BY start_ts, path_id) AS trip_id,
        count(*) OVER trip AS fragments
    FROM numbered WINDOW trip AS (PARTITION BY agency_id, vehicle_id, route_id, run_id, trip_no)
),
trips AS (
    SELECT trip_id, fragments, min(ts) AS first_ts, max(ts) AS latest_ts, list(point ORDER BY ts) AS coordinates
    FROM (
        SELECT * FROM stored_points JOIN members USING (path_id)
        QUALIFY row_number() OVER (PARTITION BY trip_id, ts ORDER BY path_id, place) = 1
    )
    GROUP BY trip_id, fragments
)
SELECT path_id, agency_id, vehicle_id, route_id, run_id, local_date, trips.* EXCLUDE (trip_id)
FROM trips JOIN archived_paths ON path_id = trip_id
