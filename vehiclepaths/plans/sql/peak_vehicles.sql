WITH {{spans}},
moments AS (
    SELECT agency_id, route_id, local_date, moment.start_ts,
        count(DISTINCT other.vehicle_id) FILTER (moment.start_ts BETWEEN other.start_ts AND other.end_ts) AS under_way,
        count(DISTINCT other.vehicle_id) AS vehicle_count
    FROM spans moment JOIN spans other USING (agency_id, route_id, local_date)
    GROUP BY ALL
)
SELECT agency_id, route_id, local_date, under_way AS peak_vehicles, start_ts AS peak_ts, vehicle_count
FROM moments
QUALIFY row_number() OVER (PARTITION BY agency_id, route_id, local_date ORDER BY under_way DESC, start_ts) = 1
