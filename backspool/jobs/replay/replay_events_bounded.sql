SELECT interval_start, interval_end, true AS processed,
    TIMESTAMP '2024-03-06 00:00:00' AS last_update, NULL::VARCHAR AS cursor_event_id,
    coalesce(sum(n_records), 0)::BIGINT AS n_events, count(batch_no) AS n_batches,
    coalesce(max(body_bytes), 0)::BIGINT AS max_batch_bytes
FROM hourly
LEFT JOIN (
    SELECT interval_start, batch_no, count(*) AS n_records, sum(strlen(body)) AS body_bytes
    FROM batched_events GROUP BY ALL
) USING (interval_start)
GROUP BY ALL
