SELECT processor_name, processor_version, interval_start, processed,
    coalesce(a.cursor_ts, l.cursor_ts) AS cursor_ts,
    coalesce(a.cursor_event_id, l.cursor_event_id) AS cursor_event_id,
    coalesce(running_count + if(last_event IS NULL, 0, n_events), n_events) AS n_events,
    if(batch_no IS NULL, last_update, TIMESTAMP '2024-03-06 00:00:00') AS last_update,
    batch_no IS NOT NULL AS saved
FROM ledger l
LEFT JOIN latest_event_acks a USING (processor_name, processor_version, interval_start)
WHERE data_type = 'EVENTS'
