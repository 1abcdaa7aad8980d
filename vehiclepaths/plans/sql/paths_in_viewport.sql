WITH {{track_points}}
SELECT viewport_id, path_id, agency_id, vehicle_id, route_id, run_id, count(*) AS point_count,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM track_points JOIN viewport_requests USING (agency_id)
WHERE abs(lat) <= 85 AND NOT (isnan(max_lng) OR isnan(max_lat))
    AND lng BETWEEN min_lng AND max_lng AND lat BETWEEN min_lat AND max_lat
    AND epoch_us(from_ts) <= ts * 1000000 AND ts * 1000000 < epoch_us(to_ts)
GROUP BY ALL
