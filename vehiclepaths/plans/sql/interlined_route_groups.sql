WITH RECURSIVE
served AS (SELECT DISTINCT agency_id, vehicle_id, local_date, route_id FROM archived_paths),
links AS (
    SELECT DISTINCT agency_id, a.route_id, b.route_id AS other
    FROM served a JOIN served b USING (agency_id, vehicle_id, local_date)
),
chained AS (
    SELECT * FROM links
    UNION
    SELECT chained.agency_id, chained.route_id, links.other
    FROM chained JOIN links ON links.agency_id = chained.agency_id AND links.route_id = chained.other
)
SELECT agency_id, route_id, min(other) AS group_route_id, count(*) AS group_size,
    count(links.other) - 1 AS direct_links
FROM chained LEFT JOIN links USING (agency_id, route_id, other)
GROUP BY ALL
