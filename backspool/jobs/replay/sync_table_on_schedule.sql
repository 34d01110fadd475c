WITH RECURSIVE runs(run, clock) AS (
    VALUES (1, TIMESTAMP '2024-03-04 15:30:00'), (2, TIMESTAMP '2024-03-04 16:30:00'),
        (3, TIMESTAMP '2024-03-05 10:30:00'), (4, TIMESTAMP '2024-03-06 00:00:00')
), history AS (
    SELECT interval_start, interval_end, 0 AS run, NULL::TIMESTAMP AS swept_at FROM hourly
    UNION ALL
    SELECT interval_start, interval_end, runs.run,
        if(interval_end <= clock - INTERVAL 1 HOUR AND coalesce(swept_at < clock - INTERVAL 1 HOUR, true),
            clock, swept_at)
    FROM history JOIN runs ON runs.run = history.run + 1
)
SELECT session_alias, direction, sequence, ts, message_type, body, interval_start,
    min(run) AS first_run, count(*) AS n_deliveries
FROM history JOIN runs USING (run)
JOIN message_rows ON ts >= interval_start AND ts < interval_end AND stored_at <= clock
WHERE swept_at = clock
GROUP BY ALL
