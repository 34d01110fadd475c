WITH stretches AS (
    SELECT *, date_diff('us', instant, lead(instant) OVER (
        PARTITION BY processor_name, data_type ORDER BY instant)) AS length
    FROM (
        SELECT DISTINCT processor_name, data_type, unnest([interval_start, interval_end]) AS instant
        FROM ledger)
), covered AS (
    SELECT processor_name, data_type, instant, length, list(DISTINCT processor_version) AS versions
    FROM stretches JOIN ledger USING (processor_name, data_type)
    WHERE processed AND interval_start <= instant AND instant < interval_end
    GROUP BY ALL
)
SELECT processor_name, processor_version, data_type,
    coalesce(sum(length) FILTER (processor_version IN versions), 0)::BIGINT AS covered_micros,
    coalesce(sum(length) FILTER (processor_version NOT IN versions), 0)::BIGINT AS missing_micros,
    coalesce(sum(length) FILTER (versions = [processor_version]), 0)::BIGINT AS only_micros
FROM (SELECT DISTINCT processor_name, processor_version, data_type FROM ledger)
LEFT JOIN covered USING (processor_name, data_type)
GROUP BY ALL
