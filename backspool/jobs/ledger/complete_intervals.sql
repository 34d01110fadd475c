WITH passes AS (
    SELECT processor_name, processor_version, data_type, interval_start,
        count(*) FILTER (handshake_required OR responded_at IS NULL) AS n_breaks
    FROM calls GROUP BY ALL
), counts AS (
    SELECT processor_name, processor_version, l.data_type, interval_start, count(*) AS n_stored
    FROM ledger l
    JOIN record_rows r ON r.data_type = l.data_type AND ts >= interval_start AND ts < interval_end
    WHERE NOT processed GROUP BY ALL
), judged AS (
    SELECT *, NOT processed AND data_type IN ('EVENTS', 'MESSAGES')
        AND coalesce(n_breaks = 0, n_stored IS NULL) AS completed
    FROM ledger
    LEFT JOIN passes USING (processor_name, processor_version, data_type, interval_start)
    LEFT JOIN counts USING (processor_name, processor_version, data_type, interval_start)
)
SELECT processor_name, processor_version, data_type, interval_start,
    processed OR completed AS processed,
    if(completed, TIMESTAMP '2024-03-06 00:00:00', last_update) AS last_update,
    if(completed AND data_type = 'EVENTS', NULL, cursor_event_id) AS cursor_event_id,
    if(completed AND data_type = 'EVENTS', coalesce(n_stored, 0), n_events) AS n_events,
    if(completed AND data_type = 'MESSAGES', coalesce(n_stored, 0), n_messages) AS n_messages,
    completed
FROM judged
