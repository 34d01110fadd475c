SELECT processor_name, processor_version, interval_start, interval_end,
    session_alias, direction, sequence, ts
FROM deployed JOIN message_rows ON ts >= interval_start AND ts < interval_end
WHERE data_type = 'MESSAGES'
