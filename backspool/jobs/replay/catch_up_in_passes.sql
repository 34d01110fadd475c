WITH known AS (
    SELECT * FROM ledger
    WHERE (processor_name, processor_version, data_type) = ('audit', '2.0', 'EVENTS')
      AND interval_start >= TIMESTAMP '2024-03-04 00:30:00'
      AND interval_start < TIMESTAMP '2024-03-05 23:00:00'
), owed AS (
    SELECT * FROM known WHERE NOT processed
    UNION ALL BY NAME
    SELECT interval_start, interval_start + INTERVAL 1 HOUR AS interval_end, false AS has_cursor
    FROM (SELECT coalesce(max(interval_end), TIMESTAMP '2024-03-04 00:30:00') AS frontier FROM known),
        unnest(range(frontier, TIMESTAMP '2024-03-05 23:00:00', INTERVAL 1 HOUR)) s(interval_start)
    WHERE interval_end <= TIMESTAMP '2024-03-05 23:00:00'
)
SELECT interval_start, interval_end,
    ((row_number() OVER (ORDER BY interval_start) + 7) // 8)::INT AS pass_no,
    count(event_id) FILTER (NOT has_cursor OR (start_ts, event_id) > (cursor_ts, cursor_event_id))
        AS n_sent,
    (n_sent + 299) // 300 AS n_batches,
    greatest(count(*) OVER () - 8 * pass_no, 0) AS n_owed_after
FROM owed LEFT JOIN event_rows ON start_ts >= interval_start AND start_ts < interval_end
GROUP BY interval_start, interval_end
