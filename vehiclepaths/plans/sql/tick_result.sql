WITH {{queued_pings}}, {{tick_outcomes}}
SELECT if(is_open, 'open', 'finished') AS status, * EXCLUDE (outcome, is_open) FROM tick_outcomes
