WITH {{spans}}
SELECT agency_id, route_id, run_id, band_hour, len(times) AS path_count,
    times[(len(times) * 10 + 99) // 100] AS p10_s, times[(len(times) * 50 + 99) // 100] AS p50_s,
    times[(len(times) * 90 + 99) // 100] AS p90_s
FROM (
    SELECT agency_id, route_id, run_id,
        (hour(timezone('America/Los_Angeles', to_timestamp(start_ts))) // 3 * 3)::INT AS band_hour,
        list_sort(list(end_ts - start_ts)) AS times
    FROM distinct_spans WHERE len(coordinates) >= 3
    GROUP BY agency_id, route_id, run_id, band_hour
)
