SELECT path_id, len([p FOR p IN coordinates IF p.lng <> 0 AND p.lat <> 0]) AS point_count
FROM archived_paths WHERE point_count >= 3
