WITH {{spans}},
breaks AS (
    SELECT *, greatest(0, start_ts - max(end_ts) OVER (
        PARTITION BY agency_id, vehicle_id, local_date ORDER BY start_ts, path_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS break_s
    FROM spans
)
SELECT agency_id, vehicle_id, local_date, count(*) AS path_count, count(DISTINCT route_id) AS route_count,
    min(start_ts) AS first_ts, max(end_ts) AS last_ts, (last_ts - first_ts - sum(break_s))::BIGINT AS busy_s,
    (sum(end_ts - start_ts) - busy_s)::BIGINT AS overlap_s, max(break_s) AS longest_break_s
FROM breaks
GROUP BY agency_id, vehicle_id, local_date
