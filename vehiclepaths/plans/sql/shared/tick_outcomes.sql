counted AS (
    SELECT * FROM queued_pings
    QUALIFY row_number() OVER (PARTITION BY agency_id, vehicle_id ORDER BY sent_ts DESC, message_id DESC) = 1
        AND (point.lng <> 0 OR point.lat <> 0)
),
stored_outcomes AS (
    SELECT old.*, counted.point,
        CASE
            WHEN last_now IS NULL THEN 'untouched'
            WHEN counted.point IS NULL AND old.coordinates[-1].ts + 600 > last_now THEN 'idle'
            WHEN counted.point IS NULL THEN 'expired'
            WHEN old.coordinates[-1].ts + 600 > last_now AND old.route_id = counted.route_id
                AND old.run_id IS NOT DISTINCT FROM counted.run_id THEN 'extended'
            ELSE 'replaced'
        END AS outcome
    FROM open_paths old
    LEFT JOIN last_ticks USING (agency_id)
    LEFT JOIN counted USING (agency_id, vehicle_id)
),
tick_outcomes AS (
    SELECT agency_id, vehicle_id, outcome, outcome NOT IN ('replaced', 'expired') AS is_open,
        route_id, run_id, local_date,
        if(outcome = 'extended', greatest(latest_ts, point.ts), latest_ts) AS latest_ts,
        if(outcome = 'extended', list_append(coordinates, point), coordinates) AS coordinates
    FROM stored_outcomes
    UNION ALL
    SELECT agency_id, vehicle_id, 'started', true, route_id, run_id, local_date, point.ts, [point]
    FROM counted
    ANTI JOIN (SELECT * FROM stored_outcomes WHERE outcome = 'extended') USING (agency_id, vehicle_id)
)
