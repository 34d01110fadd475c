SELECT processor_name, processor_version, data_type, interval_start, n_batches, handshake_batch_no,
    CASE WHEN handshake_batch_no IS NULL THEN 'NONE' WHEN new_name IS NULL THEN 'FAILED'
         WHEN (new_name, new_version) = (processor_name, processor_version) THEN 'CONTINUE'
         ELSE 'STOP' END AS outcome
FROM (
    SELECT processor_name, processor_version, data_type, interval_start, count(*) AS n_batches,
        min(batch_no) FILTER (handshake_required) AS handshake_batch_no
    FROM calls GROUP BY ALL)
LEFT JOIN (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(interval_start)) AS interval_start)
    FROM processor_identities
) USING (processor_name, processor_version, data_type, interval_start)
