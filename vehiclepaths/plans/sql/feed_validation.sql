WITH {{vehicle_items}}
SELECT snapshot_id,
    CASE WHEN NOT responses.admitted THEN 'unknown_agency' WHEN NOT is_object THEN 'bad_body'
        WHEN NOT has_items THEN 'no_items' ELSE 'ok' END AS status,
    responses.header_s IS NOT NULL AS header_ok,
    if(responses.admitted AND has_items, json_array_length(document, '$.items'), 0)::BIGINT AS item_count,
    count(seq) AS valid_items, count(*) FILTER (lng = 0 OR lat = 0) AS zero_items,
    count(seq) - count(run_id) AS runless_items, count(seq) - count(DISTINCT vehicle_id) AS repeated_items
FROM responses LEFT JOIN usable_items USING (snapshot_id)
GROUP BY ALL
