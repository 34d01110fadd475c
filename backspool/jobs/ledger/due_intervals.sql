SELECT processor_name, processor_version, data_type, interval_start, interval_end, last_update,
    if(processed, 'STALE', 'UNFINISHED') AS reason, NOT processed AS due_if_open_ended
FROM ledger WHERE NOT processed OR last_update < TIMESTAMP '2024-03-05 23:00:00'
