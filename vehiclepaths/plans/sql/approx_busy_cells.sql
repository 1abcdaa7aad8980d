SELECT agency_id, floor(200 * lng)::INT AS cell_x, floor(200 * lat)::INT AS cell_y,
    (sum(count(*)) OVER (PARTITION BY agency_id))::BIGINT AS agency_pings, count(*) AS ping_estimate
FROM pings
WHERE lng <> 0 AND lat <> 0 AND abs(lng) <= 180 AND abs(lat) <= 90
GROUP BY agency_id, cell_x, cell_y
QUALIFY ping_estimate * 200 >= agency_pings
