WITH known AS (
    SELECT *, CASE WHEN NOT processed THEN 'RESUMED'
                   WHEN last_update < TIMESTAMP '2024-03-05 23:00:00' THEN 'REOPENED'
                   ELSE 'KEPT' END AS action
    FROM ledger
    WHERE (processor_name, processor_version, data_type) = ('recon', '1.0', 'MESSAGES')
      AND interval_start >= TIMESTAMP '2024-03-04 00:30:00'
      AND interval_start < TIMESTAMP '2024-03-06 12:00:00'
), planned AS (
    SELECT * FROM known
    UNION ALL BY NAME
    SELECT interval_start, interval_start + INTERVAL 1 HOUR AS interval_end, 'NEW' AS action
    FROM (SELECT coalesce(max(interval_end), TIMESTAMP '2024-03-04 00:30:00') AS frontier FROM known),
        unnest(range(frontier, TIMESTAMP '2024-03-05 23:00:00', INTERVAL 1 HOUR)) s(interval_start)
    WHERE interval_end <= TIMESTAMP '2024-03-05 23:00:00'
), sent AS (
    SELECT interval_start, session_alias, count(*) OVER (PARTITION BY interval_start) AS total,
        row_number() OVER (
            PARTITION BY interval_start ORDER BY ts, session_alias, direction, sequence) AS row_no
    FROM planned JOIN message_rows ON ts >= interval_start AND ts < interval_end
    WHERE action <> 'KEPT'
)
SELECT interval_start, interval_end, action, coalesce(total, 0) AS n_sent,
    (n_sent + 299) // 300 AS n_batches, if(action = 'KEPT', n_messages, n_sent) AS n_messages,
    coalesce(list_unique(list_concat(
        acked, list_transform(last_messages, lambda entry: entry.session_alias))), 0)::BIGINT AS n_sessions
FROM planned
LEFT JOIN (
    SELECT interval_start, total, list(session_alias) AS acked
    FROM sent WHERE row_no % 300 = 0 OR row_no = total GROUP BY ALL
) USING (interval_start)
