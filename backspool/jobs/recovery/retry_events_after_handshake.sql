WITH marked AS (
    SELECT *, min(batch_no) FILTER (event_type = 'Restart') OVER (PARTITION BY interval_start) AS broken
    FROM batched_events
), sent AS (
    SELECT interval_start, 1 AS attempt, batch_no, row_no, event_id, batch_no = broken AS asks
    FROM marked WHERE broken IS NULL OR batch_no <= broken
    UNION ALL
    -- The last kept ack is the middle of the full batch before the broken one.
    SELECT interval_start, 2, (row_no - n_kept - 1) // 300, row_no, event_id, false
    FROM (SELECT *, greatest(broken * 300 - 150, 0) AS n_kept FROM marked WHERE broken IS NOT NULL)
    WHERE row_no > n_kept
)
SELECT interval_start, attempt, batch_no, count(*) AS n_records,
    arg_min(event_id, row_no) AS first_id, arg_max(event_id, row_no) AS last_id,
    list(event_id ORDER BY row_no)[(count(*) + 1) // 2] AS ack_id,
    bool_or(asks) IS TRUE AS handshake_required
FROM sent GROUP BY ALL
