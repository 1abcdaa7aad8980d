WITH {{queued_pings}}, {{tick_outcomes}}
SELECT * EXCLUDE (latest_ts) FROM tick_outcomes
