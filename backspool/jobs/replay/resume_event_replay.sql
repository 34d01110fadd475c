WITH known AS (
    SELECT *, CASE WHEN NOT processed THEN 'RESUMED'
                   WHEN last_update < TIMESTAMP '2024-03-05 23:00:00' THEN 'REOPENED'
                   ELSE 'KEPT' END AS action
    FROM ledger
    WHERE (processor_name, processor_version, data_type) = ('audit', '1.0', 'EVENTS')
      AND interval_start >= TIMESTAMP '2024-03-04 00:30:00'
      AND interval_start < TIMESTAMP '2024-03-05 22:50:00'
), planned AS (
    SELECT * FROM known
    UNION ALL BY NAME
    SELECT interval_start, 'NEW' AS action, false AS has_cursor,
        least(interval_start + INTERVAL 1 HOUR, TIMESTAMP '2024-03-05 22:50:00') AS interval_end
    FROM (SELECT coalesce(max(interval_end), TIMESTAMP '2024-03-04 00:30:00') AS frontier FROM known),
        unnest(range(frontier, TIMESTAMP '2024-03-05 22:50:00', INTERVAL 1 HOUR)) s(interval_start)
), placed AS (
    SELECT *, action <> 'KEPT'
        AND (NOT has_cursor OR (start_ts, event_id) > (cursor_ts, cursor_event_id)) AS sent
    FROM planned LEFT JOIN event_rows ON start_ts >= interval_start AND start_ts < interval_end
)
SELECT interval_start, interval_end, action, count(event_id) FILTER (sent) AS n_sent,
    (n_sent + 299) // 300 AS n_batches,
    first(event_id ORDER BY start_ts, event_id) FILTER (sent) AS first_sent_id,
    if(action = 'KEPT', max(n_events), count(event_id)) AS n_events,
    if(action = 'KEPT', max(last_update), TIMESTAMP '2024-03-06 00:00:00') AS last_update
FROM placed GROUP BY interval_start, interval_end, action
