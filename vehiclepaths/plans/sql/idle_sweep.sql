WITH {{queued_pings}}, {{tick_outcomes}}
SELECT agency_id, vehicle_id, route_id, run_id, latest_ts, is_open
FROM tick_outcomes WHERE outcome IN ('idle', 'expired')
