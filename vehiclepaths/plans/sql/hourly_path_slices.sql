WITH {{track_points}}
SELECT path_id, hour_ts, agency_id, route_id, len(own) AS own_points,
    list_concat(own, lead(own[:1]) OVER (PARTITION BY path_id ORDER BY hour_ts)) AS coordinates
FROM (
    SELECT path_id, floor(ts / 3600)::BIGINT * 3600 AS hour_ts, agency_id, route_id, list(point ORDER BY ts) AS own
    FROM track_points GROUP BY ALL
)
