WITH {{stored_points}}
SELECT path_id, count(*) FILTER (lng = 0 OR lat = 0) AS zero_points,
    count(*) FILTER (abs(lng) > 180 OR abs(lat) > 90) AS out_of_range_points,
    count(*) FILTER (ts < stored_before) AS backward_steps, count(*) - count(DISTINCT ts) AS repeated_times,
    count(*) FILTER (ts - time_before > 600) AS long_gaps,
    local_date <> timezone('America/Los_Angeles', to_timestamp(arg_min(ts, place)))::DATE AS misdated
FROM (
    SELECT *, lag(ts) OVER (PARTITION BY path_id ORDER BY place) AS stored_before,
        lag(ts) OVER (PARTITION BY path_id ORDER BY ts) AS time_before
    FROM stored_points
)
GROUP BY path_id, local_date
HAVING misdated OR zero_points + out_of_range_points + backward_steps + repeated_times + long_gaps > 0
