WITH loads AS (
    SELECT job_id, is_new, start_us,
        count(ts) FILTER (NOT has_cursor OR (ts, event_id) > (cursor_ts, cursor_event_id)) AS n_sent
    FROM job_intervals i LEFT JOIN record_rows r
      ON r.data_type = i.data_type AND epoch_us(ts) >= start_us AND epoch_us(ts) < end_us
    GROUP BY ALL
)
SELECT job_id, count(*) FILTER (NOT is_new) AS n_due, count(*) FILTER (is_new) AS n_new,
    coalesce(sum((n_sent + batch_size - 1) // batch_size), 0)::BIGINT AS n_batches,
    coalesce(sum(n_sent), 0)::BIGINT AS n_sent
FROM accepted_jobs LEFT JOIN loads USING (job_id) GROUP BY job_id
