SELECT processor_name, processor_version, data_type, interval_start,
    coalesce(interval_end, wanted_end) AS interval_end, coalesce(l.processed, false) AS processed,
    coalesce(last_update, TIMESTAMP '2024-03-06 00:00:00') AS last_update,
    coalesce(n_events, 0) AS n_events, coalesce(n_messages, 0) AS n_messages,
    l.processed IS NULL AS inserted, coalesce(n_asked, 0) - inserted::INT AS n_refused
FROM ledger l
FULL JOIN (
    SELECT processor_name, processor_version, data_type, interval_start,
        arg_min(interval_end, update_id) AS wanted_end, count(*) AS n_asked
    FROM updates WHERE previous_update IS NULL GROUP BY ALL
) USING (processor_name, processor_version, data_type, interval_start)
