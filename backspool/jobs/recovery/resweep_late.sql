SELECT interval_start, session_alias, direction, sequence, ts, stored_at > last_update AS is_late
FROM ledger JOIN message_rows ON ts >= interval_start AND ts < interval_end
WHERE (processor_name, processor_version, data_type) = ('recon', '1.0', 'MESSAGES')
  AND processed AND last_update < TIMESTAMP '2024-03-05 23:00:00'
