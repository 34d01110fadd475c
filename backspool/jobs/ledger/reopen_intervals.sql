SELECT processor_name, processor_version, data_type, interval_start,
    processed AND NOT reopened AS processed,
    if(reopened, TIMESTAMP '2024-03-06 00:00:00', last_update) AS last_update,
    cursor_event_id, n_events, n_messages, reopened
FROM (SELECT *, processed AND last_update < TIMESTAMP '2024-03-05 23:00:00' AS reopened FROM ledger)
