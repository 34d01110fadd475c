SELECT processor_name, processor_version, data_type, interval_start, interval_end,
    interval_end <= TIMESTAMP '2024-03-05 11:10:00' AS mature,
    if(mature, 0, date_diff('us', TIMESTAMP '2024-03-05 11:10:00', interval_end) // 1000) AS wait_ms
FROM ledger
