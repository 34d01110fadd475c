SELECT processor_name, processor_version, data_type, count(*) AS n_intervals,
    count(*) FILTER (processed) AS n_processed, max(interval_end) AS frontier,
    max(last_update) AS last_update, sum(n_events)::BIGINT AS n_events,
    sum(n_messages)::BIGINT AS n_messages
FROM newest_writes GROUP BY ALL
