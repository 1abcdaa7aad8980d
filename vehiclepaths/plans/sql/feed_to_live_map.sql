WITH {{vehicle_items}},
kept AS (
    SELECT * REPLACE (coalesce(run_id, 'NONE') AS run_id), event_us // 1000000 AS ts,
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
newest_paths AS (
    SELECT * FROM (
        SELECT *,
            route_id IS NOT DISTINCT FROM lag(route_id) OVER ticks AND run_id = lag(run_id) OVER ticks
                AND lag(ts) OVER ticks + 600 > now AS continues
        FROM counted
        WINDOW ticks AS (PARTITION BY agency_id, vehicle_id ORDER BY now)
    )
    QUALIFY now >= max(now) FILTER (NOT continues) OVER (PARTITION BY agency_id, vehicle_id)
)
SELECT agency_id, vehicle_id, route_id, run_id,
    timezone('America/Los_Angeles', to_timestamp(arg_min(ts, now)))::DATE::VARCHAR AS local_iso_date,
    list([lng, lat, 0, ts] ORDER BY now) FILTER (lng <> 0 AND lat <> 0) AS positions
FROM newest_paths
GROUP BY agency_id, vehicle_id, route_id, run_id, last_now
HAVING (max(now) = last_now OR arg_max(ts, now) + 600 > last_now) AND len(positions) >= 3
