WITH known AS (
    SELECT * FROM ledger
    WHERE (processor_name, processor_version, data_type) = ('audit', '2.0', 'EVENTS')
      AND interval_start >= TIMESTAMP '2024-03-04 00:30:00'
), planned AS (
    SELECT *, 'RESUMED' AS action FROM known WHERE NOT processed
    UNION ALL BY NAME
    SELECT interval_start, interval_start + INTERVAL 45 MINUTE AS interval_end, 'NEW' AS action, false AS has_cursor
    FROM (SELECT coalesce(max(interval_end), TIMESTAMP '2024-03-04 00:30:00') AS frontier FROM known),
        unnest(range(frontier, TIMESTAMP '2024-03-06 00:00:00', INTERVAL 45 MINUTE)) s(interval_start)
), delivered AS (
    SELECT *, greatest(interval_end + INTERVAL 5 MINUTE, TIMESTAMP '2024-03-04 18:00:00') AS deadline
    FROM planned WHERE deadline <= TIMESTAMP '2024-03-06 00:00:00'
)
SELECT interval_start, interval_end, action, deadline, count(event_id) AS n_sent,
    (n_sent + 299) // 300 AS n_batches, first(event_id ORDER BY start_ts, event_id) AS first_sent_id
FROM delivered LEFT JOIN event_rows
  ON start_ts >= interval_start AND start_ts < interval_end AND stored_at <= deadline
 AND (NOT has_cursor OR (start_ts, event_id) > (cursor_ts, cursor_event_id))
GROUP BY interval_start, interval_end, action, deadline
