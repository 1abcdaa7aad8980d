WITH {{encoded_items}}
SELECT * EXCLUDE (sent_ts) FROM encoded_items
