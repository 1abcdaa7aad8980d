WITH {{vehicle_items}},
clean_pings AS (
    SELECT *, header_s - trunc(age)::BIGINT AS ts, make_timestamp(header_s * 1000000)::DATE AS local_date,
        [lng, lat] AS point
    FROM usable_items
    WHERE header_s IS NOT NULL
    QUALIFY lng <> 0 AND lat <> 0 AND 1 = row_number() OVER (
        PARTITION BY agency_id, vehicle_id, route_id, run_id, ts ORDER BY fetched_ts, snapshot_id, seq
    )
),
{{paths_by_gap}}
SELECT agency_id, local_date, concat(agency_id, '_', local_date, '_ALL_ALL.geojson') AS file_name,
    count(*) AS feature_count, sum(len(coordinates))::BIGINT AS point_count,
    count(DISTINCT vehicle_id) AS vehicle_count, min(first_ts) AS min_ts, max(latest_ts) AS max_ts
FROM paths_by_gap
GROUP BY agency_id, local_date
