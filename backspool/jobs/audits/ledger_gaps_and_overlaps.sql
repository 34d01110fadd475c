WITH reaches AS (
    SELECT *, max(interval_end) OVER (
        PARTITION BY processor_name, processor_version, data_type ORDER BY interval_start
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM ledger
), spans AS (
    SELECT *, 'GAP' AS kind, reach AS span_start, interval_start AS span_end
    FROM reaches WHERE interval_start > reach
    UNION ALL
    SELECT *, 'OVERLAP', interval_start, least(reach, interval_end)
    FROM reaches WHERE interval_start < reach
)
SELECT processor_name, processor_version, s.data_type, interval_start, kind, span_start, span_end,
    count(ts) AS n_records
FROM spans s
LEFT JOIN record_rows r ON r.data_type = s.data_type AND ts >= span_start AND ts < span_end
GROUP BY ALL
