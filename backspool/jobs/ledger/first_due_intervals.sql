SELECT processor_name, processor_version, data_type, run_mode, interval_start, interval_end,
    if(processed, 'STALE', 'UNFINISHED') AS reason
FROM (SELECT *, unnest(['BOUNDED', 'OPEN']) AS run_mode FROM ledger)
WHERE NOT processed OR (run_mode = 'BOUNDED' AND last_update < TIMESTAMP '2024-03-05 23:00:00')
QUALIFY interval_start = min(interval_start) OVER (
    PARTITION BY processor_name, processor_version, data_type, run_mode)
