SELECT time_bucket(INTERVAL 1 HOUR, start_ts, TIMESTAMP '2024-03-04 00:30:00') AS interval_start,
    interval_start + INTERVAL 1 HOUR AS interval_end, count(*) AS n_events,
    last(event_id ORDER BY start_ts, event_id) AS last_id, max(start_ts) AS last_ts
FROM event_rows WHERE start_ts >= TIMESTAMP '2024-03-04 00:30:00' GROUP BY interval_start
