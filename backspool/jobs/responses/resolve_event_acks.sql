SELECT processor_name, processor_version, interval_start, batch_no,
    CASE WHEN handshake_required THEN 'HANDSHAKE' WHEN ack_id IS NULL THEN 'NO_ACK'
         WHEN cursor_ts IS NOT NULL THEN 'RESOLVED' ELSE 'IGNORED' END AS status,
    cursor_ts, cursor_event_id
FROM event_log
LEFT JOIN event_acks USING (processor_name, processor_version, interval_start, batch_no)
