WITH totals AS (
    SELECT interval_start, interval_end, count(event_id) AS n_events,
        min(batch_no) FILTER (event_type = 'Restart') * 300 AS n_kept
    FROM hourly LEFT JOIN batched_events USING (interval_start, interval_end) GROUP BY ALL
)
SELECT '1.0' AS processor_version, t.interval_start, t.interval_end, n_kept IS NULL AS processed,
    event_id AS cursor_event_id, coalesce(n_kept, n_events) AS n_events
FROM totals t LEFT JOIN batched_events e ON e.interval_start = t.interval_start AND row_no = n_kept
UNION ALL
SELECT '2.0', interval_start, interval_end, true, NULL, n_events
FROM totals WHERE (SELECT count(n_kept) FROM totals) > 0
