SELECT interval_start, batch_no, count(*) AS n_records, count(DISTINCT session_alias) AS n_sessions,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
    arg_max(session_alias, row_no) AS ack_session_alias,
    arg_max(direction, row_no) AS ack_direction,
    arg_max(sequence, row_no) AS ack_sequence,
    count(*) FILTER (message_type = 'Restart') > 0 AS handshake_required
FROM (
    SELECT * FROM batched_messages
    QUALIFY (batch_no > min(batch_no) FILTER (message_type = 'Restart')
        OVER (PARTITION BY interval_start)) IS NOT TRUE)
GROUP BY ALL
