WITH {{track_points}}
SELECT agency_id, route_id, isodow(wall) >= 6 AS is_weekend, hour(wall)::INT AS local_hour, count(*) AS step_count,
    sum(step_m) / sum(step_s) AS speed_mps, speed_mps / nullif(any_value(overall), 0) AS relative_speed
FROM (
    SELECT *, timezone('America/Los_Angeles', to_timestamp(previous.ts)) AS wall,
        sum(step_m) OVER route / sum(step_s) OVER route AS overall
    FROM track_points WHERE step_s <= 600 AND step_m / step_s <= 40
    WINDOW route AS (PARTITION BY agency_id, route_id)
)
GROUP BY agency_id, route_id, is_weekend, local_hour
