WITH {{clean_pings}},
classified AS (
    SELECT *, CASE
        WHEN ping_id IN (SELECT ping_id FROM clean_pings) THEN 'kept'
        WHEN ping_id IN (SELECT ping_id FROM first_copies) THEN 'zeroed'
        WHEN ping_id IN (SELECT ping_id FROM complete_pings) THEN 'repeated'
        ELSE 'incomplete'
    END AS class
    FROM pings
)
SELECT agency_id, local_date, count(*) AS ping_count,
    count(*) FILTER (class = 'incomplete') AS incomplete, count(*) FILTER (class = 'repeated') AS repeated,
    count(*) FILTER (class = 'zeroed') AS zeroed, count(*) FILTER (class = 'kept') AS kept,
    count(*) FILTER (class = 'kept' AND (abs(lng) > 180 OR abs(lat) > 90)) AS out_of_range,
    count(*) FILTER (class = 'kept' AND run_id IS NULL) AS runless,
    count(*) FILTER (class = 'kept' AND epoch(fetched_ts) - epoch(event_ts) >= 600) AS stale
FROM classified
GROUP BY agency_id, local_date
