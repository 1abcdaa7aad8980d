WITH {{queued_pings}}, {{tick_outcomes}}
SELECT * EXCLUDE (outcome, is_open) FROM tick_outcomes WHERE is_open
