SELECT interval_start, interval_start + INTERVAL 10 MINUTE AS interval_end,
    count(*) FILTER (data_type = 'EVENTS') AS n_events,
    count(*) FILTER (data_type = 'MESSAGES') AS n_messages
FROM range(TIMESTAMP '2024-03-04 00:30:00', TIMESTAMP '2024-03-05 22:50:00', INTERVAL 10 MINUTE)
    starts(interval_start)
LEFT JOIN record_rows ON ts >= interval_start AND ts < interval_start + INTERVAL 10 MINUTE
GROUP BY ALL
