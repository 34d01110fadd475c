SELECT interval_start, interval_end, true AS processed, count(event_id) AS n_events,
    count(event_id) AS n_accepted, coalesce(sum(strlen(body)), 0)::BIGINT AS accepted_bytes
FROM hourly LEFT JOIN batched_events USING (interval_start, interval_end) GROUP BY ALL
