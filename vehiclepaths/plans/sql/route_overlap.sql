WITH {{route_pairs}}
SELECT *, shared_cells / (cells_a + cells_b - shared_cells) AS jaccard FROM route_pairs WHERE route_a < route_b
