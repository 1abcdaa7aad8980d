WITH {{reports}},
legs AS (
    SELECT ping_id, agency_id, vehicle_id, unnest(['in', 'out', 'past']) AS leg,
        unnest([earlier, point, earlier]) AS a, unnest([point, later, later]) AS b
    FROM (
        SELECT *, lag(point) OVER in_time AS earlier, lead(point) OVER in_time AS later
        FROM reports WINDOW in_time AS (PARTITION BY agency_id, vehicle_id ORDER BY ts)
    )
),
speeds AS (
    SELECT *, 2 * 6371000 * asin(sqrt(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2
    )) / (b.ts - a.ts) AS speed
    FROM legs
)
SELECT ping_id, agency_id, vehicle_id,
    max(speed) FILTER (leg = 'in') AS speed_in_mps, max(speed) FILTER (leg = 'out') AS speed_out_mps
FROM speeds
GROUP BY ping_id, agency_id, vehicle_id
HAVING speed_in_mps > 40 AND speed_out_mps > 40 AND max(speed) FILTER (leg = 'past') <= 40
