WITH {{track_points}},
celled AS (SELECT *, floor(200 * lng) AS x, floor(200 * lat) AS y FROM track_points),
visits AS (SELECT DISTINCT agency_id, route_id, vehicle_id, x, y FROM celled),
judged AS (
    SELECT *, count(*) OVER (PARTITION BY path_id) AS point_count FROM celled
    QUALIFY count(DISTINCT vehicle_id) OVER (PARTITION BY agency_id, route_id) >= 3
),
off_points AS (
    SELECT *, point_no - row_number() OVER (PARTITION BY path_id ORDER BY ts) AS stretch
    FROM judged ANTI JOIN visits
        ON visits.agency_id = judged.agency_id AND visits.route_id = judged.route_id
        AND visits.vehicle_id <> judged.vehicle_id AND abs(visits.x - judged.x) <= 1 AND abs(visits.y - judged.y) <= 1
)
SELECT path_id, agency_id, route_id, point_count, count(*) AS off_points, max(in_a_row) AS longest_stretch,
    min(ts) AS first_off_ts
FROM (SELECT *, count(*) OVER (PARTITION BY path_id, stretch) AS in_a_row FROM off_points)
GROUP BY path_id, agency_id, route_id, point_count
HAVING longest_stretch >= 3
