WITH {{vehicle_items}},
gaps AS (
    SELECT agency_id, fetched_ts AS last_good_ts,
        lead(fetched_ts) OVER (PARTITION BY agency_id ORDER BY fetched_ts) AS next_good_ts
    FROM (SELECT DISTINCT agency_id, fetched_ts FROM responses WHERE has_items)
)
SELECT *,
    (
        SELECT count(*) FROM responses
        WHERE responses.agency_id = gaps.agency_id AND fetched_ts > last_good_ts AND fetched_ts < next_good_ts
    ) AS failed_responses,
    epoch_us(next_good_ts) - epoch_us(last_good_ts) > 600000000 AS splits_paths
FROM gaps
WHERE epoch_us(next_good_ts) - epoch_us(last_good_ts) > 150000000
