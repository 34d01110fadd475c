WITH known AS (
    SELECT * FROM ledger
    WHERE processor_name = 'audit' AND processor_version IN ('2.0', '3.0') AND data_type = 'EVENTS'
      AND interval_start >= TIMESTAMP '2024-03-04 00:30:00'
      AND interval_start < TIMESTAMP '2024-03-05 22:50:00'
), frontiers AS (
    SELECT processor_version, coalesce(max(interval_end), TIMESTAMP '2024-03-04 00:30:00') AS frontier
    FROM (VALUES ('2.0'), ('3.0')) versions(processor_version)
    LEFT JOIN known USING (processor_version) GROUP BY ALL
), owed AS (
    SELECT *, 'UNFINISHED' AS reason FROM known WHERE NOT processed
    UNION ALL BY NAME
    SELECT processor_version, interval_start, false AS has_cursor, 'NEW' AS reason,
        least(interval_start + INTERVAL 1 HOUR, TIMESTAMP '2024-03-05 22:50:00') AS interval_end
    FROM frontiers,
        unnest(range(frontier, TIMESTAMP '2024-03-05 22:50:00', INTERVAL 1 HOUR)) s(interval_start)
)
SELECT processor_version, interval_start, interval_end, event_id, start_ts, reason
FROM owed JOIN event_rows ON start_ts >= interval_start AND start_ts < interval_end
WHERE NOT has_cursor OR (start_ts, event_id) > (cursor_ts, cursor_event_id)
