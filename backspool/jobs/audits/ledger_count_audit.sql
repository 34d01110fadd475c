WITH counts AS (
    SELECT data_type, interval_start, interval_end, count(*) AS n
    FROM (SELECT DISTINCT data_type, interval_start, interval_end FROM ledger WHERE processed)
    JOIN record_rows USING (data_type)
    WHERE ts >= interval_start AND ts < interval_end GROUP BY ALL
)
SELECT processor_name, processor_version, data_type, interval_start, interval_end,
    if(data_type = 'EVENTS', n_events, n_messages) AS n_recorded, coalesce(n, 0) AS n_stored,
    n_stored - n_recorded AS difference
FROM ledger LEFT JOIN counts USING (data_type, interval_start, interval_end)
WHERE processed AND data_type IN ('EVENTS', 'MESSAGES') AND difference <> 0
