SELECT * EXCLUDE (running_count), concat_ws(':', session_alias, direction, sequence) AS message_id
FROM message_acks
