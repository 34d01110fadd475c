WITH starts AS (
    SELECT processor_name, processor_version, data_type,
        unnest(range(frontier, TIMESTAMP '2024-03-05 23:00:00', INTERVAL 1 HOUR)) AS interval_start
    FROM (
        SELECT processor_name, processor_version, data_type, max(interval_end) AS frontier
        FROM ledger GROUP BY ALL)
)
SELECT processor_name, processor_version, data_type, 'BOUNDED' AS run_mode, interval_start,
    least(interval_start + INTERVAL 1 HOUR, TIMESTAMP '2024-03-05 22:50:00') AS interval_end
FROM starts WHERE interval_start < TIMESTAMP '2024-03-05 22:50:00'
UNION ALL
SELECT processor_name, processor_version, data_type, 'OPEN', interval_start,
    interval_start + INTERVAL 1 HOUR AS interval_end
FROM starts WHERE interval_end <= TIMESTAMP '2024-03-05 23:00:00'
