WITH sent AS (
    SELECT *, count(*) OVER (PARTITION BY interval_start) AS total,
        row_number() OVER (
            PARTITION BY interval_start ORDER BY ts, session_alias, direction, sequence) AS row_no
    FROM (SELECT *, time_bucket(INTERVAL 10 MINUTE, ts) AS interval_start FROM message_rows)
    WHERE stored_at <= interval_start + INTERVAL 15 MINUTE
)
SELECT interval_start, interval_start + INTERVAL 10 MINUTE AS interval_end,
    coalesce(max(total), 0) AS n_messages, count(row_no) AS n_batches,
    count(DISTINCT session_alias) AS n_sessions, date_trunc('second', max(ts)) AS checkpoint_ts
FROM range(TIMESTAMP '2024-03-04 00:30:00', TIMESTAMP '2024-03-06 00:00:00', INTERVAL 10 MINUTE)
    starts(interval_start)
LEFT JOIN (SELECT * FROM sent WHERE row_no % 500 = 0 OR row_no = total) USING (interval_start)
WHERE interval_start + INTERVAL 15 MINUTE <= TIMESTAMP '2024-03-06 00:00:00'
GROUP BY ALL
