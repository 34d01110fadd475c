SELECT session_alias, direction, sequence, ts, interval_start, batch_no,
    lag(sequence) OVER session AS previous_sequence, row_number() OVER session AS n_seen
FROM batched_messages
WINDOW session AS (PARTITION BY interval_start, session_alias, direction ORDER BY row_no)
QUALIFY sequence < previous_sequence
