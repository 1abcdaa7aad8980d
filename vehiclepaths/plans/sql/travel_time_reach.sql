WITH RECURSIVE {{track_points}},
links AS (
    SELECT agency_id, [floor(100 * previous.lng), floor(100 * previous.lat)]::INT[] AS a,
        [floor(100 * lng), floor(100 * lat)]::INT[] AS b, list_sort(list(step_s))[(count(*) + 1) // 2] AS cost
    FROM track_points WHERE step_s <= 600 AND a <> b
    GROUP BY agency_id, a, b HAVING count(DISTINCT vehicle_id) >= 2
),
hubs AS (
    SELECT agency_id, a FROM links GROUP BY agency_id, a
    QUALIFY row_number() OVER (PARTITION BY agency_id ORDER BY count(*) DESC, a) = 1
),
reached (agency_id, cell, travel_s) USING KEY (agency_id, cell) AS (
    SELECT agency_id, a, 0::BIGINT FROM hubs
    UNION ALL
    SELECT links.agency_id, b, min(reached.travel_s + cost)
    FROM reached
    JOIN links ON links.agency_id = reached.agency_id AND a = reached.cell
    LEFT JOIN recurring.reached known ON known.agency_id = links.agency_id AND known.cell = b
    WHERE known.travel_s IS NULL OR reached.travel_s + cost < known.travel_s
    GROUP BY links.agency_id, b
)
SELECT agency_id, cell[1] AS cell_x, cell[2] AS cell_y, travel_s FROM reached
