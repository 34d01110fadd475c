WITH placed AS (
    SELECT job_id, start_us, body, record_type,
        NOT has_cursor OR (ts, event_id) > (cursor_ts, cursor_event_id) AS owed,
        (row_number() OVER (
            PARTITION BY job_id, start_us, owed ORDER BY ts, event_id, session_alias, direction, sequence
        ) - 1) // batch_size * batch_size AS n_earlier
    FROM job_intervals i JOIN record_rows r
      ON r.data_type = i.data_type AND epoch_us(ts) >= start_us AND epoch_us(ts) < end_us
), totals AS (
    SELECT job_id, start_us, data_type, batch_size, count(owed) AS n_records, count(*) FILTER (owed) AS n_owed,
        min(n_earlier) FILTER (owed AND record_type = 'Restart') AS n_acked,
        count(*) FILTER (owed AND body IS NULL) AS n_findings
    FROM job_intervals LEFT JOIN placed USING (job_id, start_us) GROUP BY ALL
)
SELECT job_id, make_timestamp(start_us::BIGINT) AS interval_start, n_acked IS NOT NULL AS halted,
    CASE WHEN NOT halted THEN n_records WHEN n_acked > 0 THEN n_records - n_owed + n_acked END AS n_saved,
    least(n_acked + batch_size, n_owed) AS n_run1,
    CASE WHEN NOT halted THEN 0 WHEN data_type = 'EVENTS' THEN n_owed - n_acked ELSE n_owed END AS n_run2,
    n_findings
FROM totals
