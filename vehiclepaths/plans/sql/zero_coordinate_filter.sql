SELECT * FROM pings WHERE lng <> 0 AND lat <> 0
