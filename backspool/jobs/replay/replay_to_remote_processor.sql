WITH known AS (
    SELECT *, NOT processed OR last_update < TIMESTAMP '2024-03-05 23:00:00' AS due
    FROM ledger
    WHERE (processor_name, processor_version) = ('audit', '1.0') AND data_type IN ('EVENTS', 'MESSAGES')
      AND interval_start >= TIMESTAMP '2024-03-04 00:30:00'
      AND interval_start < TIMESTAMP '2024-03-05 22:50:00'
), frontiers AS (
    SELECT data_type, coalesce(max(interval_end), TIMESTAMP '2024-03-04 00:30:00') AS frontier
    FROM (VALUES ('EVENTS'), ('MESSAGES')) kinds(data_type) LEFT JOIN known USING (data_type)
    GROUP BY ALL
), planned AS (
    SELECT * FROM known
    UNION ALL BY NAME
    SELECT data_type, interval_start, true AS due, false AS has_cursor,
        least(interval_start + INTERVAL 1 HOUR, TIMESTAMP '2024-03-05 22:50:00') AS interval_end
    FROM frontiers,
        unnest(range(frontier, TIMESTAMP '2024-03-05 22:50:00', INTERVAL 1 HOUR)) s(interval_start)
), sent AS (
    SELECT data_type, interval_start, session_alias, body, count(*) OVER same_interval AS total,
        row_number() OVER (
            same_interval ORDER BY ts, event_id, session_alias, direction, sequence) AS row_no
    FROM planned JOIN record_rows USING (data_type)
    WHERE due AND ts >= interval_start AND ts < interval_end
      AND (NOT has_cursor OR (ts, event_id) > (cursor_ts, cursor_event_id))
    WINDOW same_interval AS (PARTITION BY data_type, interval_start)
)
SELECT data_type, interval_start, interval_end, true AS processed, coalesce(total, 0) AS n_sent,
    (n_sent + 299) // 300 AS n_batches, n_batches AS n_acked, coalesce(bytes, 0)::BIGINT AS body_bytes,
    coalesce(list_unique(list_concat(
        acked, list_transform(last_messages, lambda entry: entry.session_alias))), 0)::BIGINT AS n_sessions
FROM planned
LEFT JOIN (
    SELECT data_type, interval_start, total, sum(strlen(body)) AS bytes,
        list(session_alias) FILTER (row_no % 300 = 0 OR row_no = total) AS acked
    FROM sent GROUP BY ALL
) USING (data_type, interval_start)
