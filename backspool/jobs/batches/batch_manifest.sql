SELECT interval_start, interval_end, batch_no, count(*) AS n_records,
    arg_max(event_id, row_no) AS last_id, count(*) = 300 AS is_full,
    sum(count(*)) OVER (PARTITION BY interval_start ORDER BY batch_no)::BIGINT AS running_count
FROM batched_events GROUP BY interval_start, interval_end, batch_no
