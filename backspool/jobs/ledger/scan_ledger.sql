SELECT interval_start, interval_end, processed, last_update, n_events, cursor_ts, cursor_event_id
FROM ledger
WHERE (processor_name, processor_version, data_type) = ('audit', '1.0', 'EVENTS')
  AND interval_start >= TIMESTAMP '2024-03-04 00:30:00'
  AND interval_start < TIMESTAMP '2024-03-05 22:50:00'
