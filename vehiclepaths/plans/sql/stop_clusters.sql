WITH RECURSIVE {{track_points}},
halts AS (
    SELECT agency_id, route_id, vehicle_id, previous.lng, previous.lat,
        floor(5000 * previous.lng)::INT AS x, floor(5000 * previous.lat)::INT AS y
    FROM track_points WHERE step_m <= 30 AND step_s <= 600
),
dense AS (SELECT agency_id, x, y FROM halts GROUP BY ALL HAVING count(DISTINCT vehicle_id) >= 2),
chained AS (
    SELECT agency_id, x, y, [x, y] AS origin FROM dense
    UNION
    SELECT agency_id, dense.x, dense.y, origin FROM chained JOIN dense USING (agency_id)
    WHERE abs(dense.x - chained.x) <= 1 AND abs(dense.y - chained.y) <= 1
)
SELECT agency_id, stop[1] AS cell_x, stop[2] AS cell_y, count(DISTINCT (x, y)) AS cell_count,
    count(*) AS halt_count, count(DISTINCT route_id) AS route_count, avg(lng) AS lng, avg(lat) AS lat
FROM halts JOIN (SELECT agency_id, x, y, min(origin) AS stop FROM chained GROUP BY ALL) USING (agency_id, x, y)
GROUP BY agency_id, stop
