WITH {{track_points}},
passages AS (
    SELECT DISTINCT agency_id, route_id, run_id, floor(200 * lng) AS x, floor(200 * lat) AS y, vehicle_id,
        min(ts) AS ts
    FROM track_points WHERE run_id IS NOT NULL
    GROUP BY path_id, agency_id, route_id, run_id, x, y, vehicle_id
),
headways AS (
    SELECT *, ts - lag(ts) OVER cell AS seconds FROM passages
    WINDOW cell AS (PARTITION BY agency_id, route_id, run_id, x, y ORDER BY ts, vehicle_id)
    QUALIFY vehicle_id <> lag(vehicle_id) OVER cell AND seconds <= 3600
)
SELECT agency_id, route_id, run_id, count(*) AS headway_count, avg(seconds) AS mean_headway_s,
    count(*) FILTER (seconds < 120) AS short_headways,
    sum(seconds * seconds) / nullif(2 * sum(seconds), 0) AS expected_wait_s
FROM headways
GROUP BY agency_id, route_id, run_id
