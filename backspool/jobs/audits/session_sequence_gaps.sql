SELECT session_alias, direction, lag(sequence) OVER run AS after_sequence,
    sequence AS before_sequence, sequence - 1 - after_sequence AS n_missing,
    lag(ts) OVER run AS after_ts, ts AS before_ts
FROM message_rows
WINDOW run AS (PARTITION BY session_alias, direction ORDER BY sequence)
QUALIFY n_missing > 0
