SELECT interval_start, interval_start + INTERVAL 1 HOUR AS interval_end, true AS processed,
    count(event_id) AS n_events, (count(event_id) + 299) // 300 AS n_batches,
    last(event_id ORDER BY start_ts, event_id) AS last_sent_id
FROM range(TIMESTAMP '2024-03-04 00:30:00', TIMESTAMP '2024-03-06 00:00:00', INTERVAL 1 HOUR)
    starts(interval_start)
LEFT JOIN event_rows
  ON time_bucket(INTERVAL 1 HOUR, start_ts, TIMESTAMP '2024-03-04 00:30:00') = interval_start
 AND stored_at <= interval_start + INTERVAL 2 HOUR
WHERE interval_start + INTERVAL 2 HOUR <= TIMESTAMP '2024-03-06 00:00:00'
GROUP BY ALL
