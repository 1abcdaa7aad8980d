WITH {{reports}}
SELECT zoom, least(floor((lng + 180) / 360 * 2 ^ zoom), 2 ^ zoom - 1)::INT AS tile_x,
    floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * 2 ^ zoom)::INT AS tile_y,
    count(*) AS report_count, count(DISTINCT (agency_id, vehicle_id)) AS vehicle_count,
    count(DISTINCT (agency_id, route_id)) AS route_count
FROM (SELECT *, unnest([8, 10, 12, 14, 16]) AS zoom FROM reports WHERE abs(lat) <= 85)
GROUP BY zoom, tile_x, tile_y
