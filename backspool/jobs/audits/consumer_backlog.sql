WITH consumers AS (
    SELECT processor_name, processor_version, data_type,
        count(*) FILTER (NOT processed) AS n_unfinished, max(interval_end) AS frontier
    FROM ledger GROUP BY ALL
), unfinished AS (
    SELECT processor_name, processor_version, data_type, count(*) AS n
    FROM ledger JOIN record_rows USING (data_type)
    WHERE NOT processed AND ts >= interval_start AND ts < interval_end
      AND (NOT has_cursor OR (ts, event_id) > (cursor_ts, cursor_event_id))
    GROUP BY ALL
), ahead AS (
    SELECT processor_name, processor_version, data_type, count(*) AS n
    FROM consumers JOIN record_rows USING (data_type)
    WHERE ts >= frontier AND ts < TIMESTAMP '2024-03-05 23:00:00'
    GROUP BY ALL
)
SELECT processor_name, processor_version, data_type, n_unfinished,
    coalesce(unfinished.n, 0) AS owed_unfinished, frontier, coalesce(ahead.n, 0) AS owed_new
FROM consumers
LEFT JOIN unfinished USING (processor_name, processor_version, data_type)
LEFT JOIN ahead USING (processor_name, processor_version, data_type)
