SELECT interval_start, interval_start + INTERVAL 1 HOUR AS interval_end, session_alias,
    count(*) AS n_messages, max(ts) AS last_ts
FROM (
    SELECT *, time_bucket(INTERVAL 1 HOUR, ts, TIMESTAMP '2024-03-04 00:30:00') AS interval_start,
        interval_start + INTERVAL 2 HOUR AS deadline
    FROM message_rows WHERE ts >= TIMESTAMP '2024-03-04 00:30:00')
WHERE stored_at <= deadline AND deadline < (SELECT max(stored_at) FROM message_rows)
GROUP BY ALL
