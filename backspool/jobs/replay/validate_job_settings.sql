SELECT job_id, error, data_type, range_start, range_end, length_seconds, batch_size, lag_ms, stale_ms
FROM checked_jobs WHERE error IS NULL
UNION ALL BY NAME
SELECT job_id, error FROM checked_jobs WHERE error IS NOT NULL
