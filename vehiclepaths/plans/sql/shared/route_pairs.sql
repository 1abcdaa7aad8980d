{{stored_points}},
footprints AS (
    SELECT agency_id, route_id, floor(200 * lng) AS x, floor(200 * lat) AS y,
        count(*) OVER (PARTITION BY agency_id, route_id) AS cells
    FROM stored_points WHERE is_plausible
    GROUP BY agency_id, route_id, x, y HAVING count(DISTINCT vehicle_id) >= 2
),
route_pairs AS (
    SELECT agency_id, a.route_id AS route_a, b.route_id AS route_b, a.cells AS cells_a, b.cells AS cells_b,
        count(*) AS shared_cells
    FROM footprints a JOIN footprints b USING (agency_id, x, y)
    WHERE a.route_id <> b.route_id
    GROUP BY ALL
)
