WITH {{reports}},
sightings AS (
    SELECT *, floor(ts / 60) AS minute FROM reports
    QUALIFY ts = max(ts) OVER (PARTITION BY agency_id, vehicle_id, minute) AND run_id IS NOT NULL
),
bunched AS (
    SELECT DISTINCT a.ping_id, a.vehicle_id AS bunched_vehicle
    FROM sightings a JOIN sightings b USING (agency_id, route_id, run_id, minute)
    WHERE a.vehicle_id <> b.vehicle_id AND 200 >= 2 * 6371000 * asin(sqrt(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2
    ))
)
SELECT agency_id, route_id, floor(ts / 3600)::BIGINT * 3600 AS hour_ts, count(*) AS sightings,
    count(bunched_vehicle) AS bunched_sightings, count(DISTINCT bunched_vehicle) AS bunched_vehicles
FROM sightings LEFT JOIN bunched USING (ping_id)
GROUP BY agency_id, route_id, hour_ts
