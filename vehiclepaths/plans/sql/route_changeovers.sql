WITH {{spans}}
SELECT agency_id, from_route_id, route_id AS to_route_id, count(*) AS changeovers,
    count(DISTINCT vehicle_id) AS vehicle_count, avg(pause) AS mean_pause_s
FROM (
    SELECT *, lag(route_id) OVER trips AS from_route_id, start_ts - lag(end_ts) OVER trips AS pause
    FROM distinct_spans
    WINDOW trips AS (PARTITION BY agency_id, vehicle_id ORDER BY start_ts, end_ts, path_id)
)
WHERE pause BETWEEN 0 AND 3600
GROUP BY ALL
