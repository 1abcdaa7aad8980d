WITH {{track_points}}
SELECT agency_id,
    (row_number() OVER (PARTITION BY agency_id ORDER BY speed_mps, cell_x, cell_y))::INT AS slow_rank,
    cell_x, cell_y, step_count, speed_mps
FROM (
    SELECT agency_id, floor(200 * previous.lng)::INT AS cell_x, floor(200 * previous.lat)::INT AS cell_y,
        count(*) AS step_count, sum(step_m) / sum(step_s) AS speed_mps
    FROM track_points WHERE step_s <= 600 AND step_m / step_s <= 40
    GROUP BY agency_id, cell_x, cell_y HAVING step_count >= 20
)
QUALIFY slow_rank <= 10
