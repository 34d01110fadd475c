SELECT session_alias, direction, sequence, interval_start,
    if(interval_end <= TIMESTAMP '2024-03-04 14:30:00', 1, 2) AS run_no,
    row_number() OVER history AS n_seen, lag(ts) OVER history AS previous_ts,
    lag(if(direction = 'OUT', sequence, NULL) IGNORE NULLS) OVER history AS last_out_sequence
FROM batched_messages
WINDOW history AS (PARTITION BY session_alias ORDER BY ts, direction, sequence)
