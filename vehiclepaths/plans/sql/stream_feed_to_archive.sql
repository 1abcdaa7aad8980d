WITH {{vehicle_items}},
kept AS (
    SELECT * REPLACE (nullif(run_id, 'NONE') AS run_id), event_us // 1000000 AS ts,
        epoch_us(fetched_ts) // 60000000 * 60 + 60 AS now
    FROM usable_items
    QUALIFY row_number() OVER (PARTITION BY agency_id, vehicle_id, ts // 60 ORDER BY fetched_ts, snapshot_id, seq) = 1
),
counted AS (
    SELECT *, max(now) OVER (PARTITION BY agency_id) AS last_now
    FROM kept
    QUALIFY (lng <> 0 OR lat <> 0) AND 1 = row_number() OVER (
        PARTITION BY agency_id, vehicle_id, now ORDER BY fetched_ts DESC, snapshot_id DESC, seq DESC
    )
),
numbered AS (
    SELECT *, sum((NOT continues)::INT) OVER (PARTITION BY agency_id, vehicle_id ORDER BY now)::INT AS path_no
    FROM (
        SELECT *,
            route_id IS NOT DISTINCT FROM lag(route_id) OVER ticks
                AND run_id IS NOT DISTINCT FROM lag(run_id) OVER ticks
                AND lag(ts) OVER ticks + 600 > now AS continues
        FROM counted
        WINDOW ticks AS (PARTITION BY agency_id, vehicle_id ORDER BY now)
    )
)
SELECT agency_id, vehicle_id, path_no, route_id, run_id,
    timezone('America/Los_Angeles', to_timestamp(arg_min(ts, now)))::DATE AS local_date,
    path_no = max(path_no) OVER (PARTITION BY agency_id, vehicle_id)
        AND (max(now) = last_now OR arg_max(ts, now) + 600 > last_now) AS is_open,
    list({'lng': lng, 'lat': lat, 'alt': 0::DOUBLE, 'ts': ts} ORDER BY now) AS coordinates
FROM numbered
GROUP BY agency_id, vehicle_id, path_no, route_id, run_id, last_now
