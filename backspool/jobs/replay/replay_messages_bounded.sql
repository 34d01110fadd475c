WITH acks AS (
    SELECT *, count(*) OVER (PARTITION BY interval_start) AS n_messages
    FROM batched_messages
    QUALIFY row_no = max(row_no) FILTER (message_type IS DISTINCT FROM 'Heartbeat')
        OVER (PARTITION BY interval_start, batch_no)
)
SELECT interval_start, interval_end, true AS processed, n_messages,
    session_alias, direction, sequence, date_trunc('second', ts) AS ts
FROM acks QUALIFY row_no = max(row_no) OVER (PARTITION BY interval_start, session_alias)
