WITH {{vehicle_items}}, {{route_items}}, {{queued_pings}},
verdicts AS (
    SELECT 'vehicle_feed' AS source, agency_id, fetched_ts AS received_ts,
        CASE WHEN NOT admitted THEN 'unknown_agency' WHEN NOT is_object THEN 'bad_body'
            WHEN NOT has_items THEN 'no_items' END AS problem
    FROM responses
    UNION ALL
    SELECT 'vehicle_feed', agency_id, fetched_ts, problem FROM items WHERE admitted
    UNION ALL
    SELECT 'route_feed', agency_id, fetched_ts,
        if(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', 'bad_items', 'bad_body')
    FROM route_snapshots ANTI JOIN catalogs USING (snapshot_id)
    UNION ALL
    SELECT 'message_queue', group_id, sent_ts, problem
    FROM checked_messages JOIN (SELECT DISTINCT message_id, group_id FROM ping_messages) USING (message_id)
)
SELECT source, agency_id, timezone('UTC', received_ts)::DATE AS received_date, problem, count(*) AS rejected,
    min(received_ts) AS first_seen, max(received_ts) AS last_seen
FROM verdicts
WHERE problem IS NOT NULL
GROUP BY ALL
