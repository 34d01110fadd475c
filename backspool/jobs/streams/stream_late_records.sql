SELECT processor_name, processor_version, interval_start, interval_end, count(*) AS n_late,
    min(ts) AS first_late_ts, max(stored_at) AS last_stored_at
FROM deployed JOIN message_rows ON ts >= interval_start AND ts < interval_end
WHERE processed AND data_type = 'MESSAGES' AND stored_at > last_update
GROUP BY ALL
