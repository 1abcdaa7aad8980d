spans AS (
    SELECT *,
        list_min([point.ts FOR point IN coordinates]) AS start_ts,
        list_max([point.ts FOR point IN coordinates]) AS end_ts
    FROM archived_paths
),
distinct_spans AS (SELECT min(path_id) AS path_id, * EXCLUDE (path_id) FROM spans GROUP BY ALL)
