SELECT processor_name, processor_version, data_type, interval_start, interval_end, processed,
    last_update, last_event.event_id AS cursor_event_id,
    coalesce(len(last_messages), 0) AS n_sessions, n_events, n_messages, update_id
FROM newest_writes
