SELECT session_alias, direction, sequence, interval_start,
    row_number() OVER history AS n_seen, lag(ts) OVER history AS previous_ts,
    lag(if(direction = 'OUT', sequence, NULL) IGNORE NULLS) OVER history AS last_out_sequence
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, ts, TIMESTAMP '2024-03-04 00:30:00') AS interval_start FROM message_rows)
WHERE ts >= TIMESTAMP '2024-03-04 00:30:00'
    AND interval_start + INTERVAL 2 HOUR BETWEEN stored_at AND TIMESTAMP '2024-03-06 00:00:00'
WINDOW history AS (PARTITION BY session_alias ORDER BY ts, direction, sequence)
