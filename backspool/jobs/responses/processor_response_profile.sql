SELECT processor_name, processor_version, data_type, count(DISTINCT interval_start) AS n_passes,
    count(*) AS n_batches, sum(n_records)::BIGINT AS n_records, count(*) FILTER (acked) AS n_acks,
    count(*) FILTER (handshake_required) AS n_handshakes, count(*) - count(ms) AS n_unanswered,
    avg(ms) AS mean_ms,
    list(ms ORDER BY ms NULLS LAST)[(count(ms) * 95 + 99) // 100] AS p95_ms,
    max(ms) AS max_ms
FROM calls GROUP BY ALL
