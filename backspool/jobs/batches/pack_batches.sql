SELECT 'audit-backfill' AS job_name, interval_start, batch_no, count(*) AS n_records,
    string_agg(event_id, ',' ORDER BY row_no) AS event_ids,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM batched_events GROUP BY ALL
