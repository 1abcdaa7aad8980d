SELECT dedup_id, message_id, sent_ts, group_id, body FROM ping_messages
QUALIFY row_number() OVER (PARTITION BY dedup_id ORDER BY sent_ts, message_id) = 1
