WITH RECURSIVE {{route_pairs}},
reached (agency_id, route_a, route_b, transfers) USING KEY (agency_id, route_a, route_b) AS (
    SELECT agency_id, route_a, route_b, 1 FROM route_pairs
    UNION ALL
    SELECT DISTINCT reached.agency_id, reached.route_a, onward.route_b, reached.transfers + 1
    FROM reached
    JOIN route_pairs onward ON onward.agency_id = reached.agency_id AND onward.route_a = reached.route_b
    ANTI JOIN recurring.reached known
        ON known.agency_id = reached.agency_id AND known.route_a = reached.route_a AND known.route_b = onward.route_b
)
SELECT * FROM reached WHERE route_a < route_b
