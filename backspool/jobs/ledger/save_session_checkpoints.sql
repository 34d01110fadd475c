WITH entries AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM (
        SELECT processor_name, processor_version, interval_start, n_messages, false AS saved,
            unnest(last_messages, recursive := true), generate_subscripts(last_messages, 1) AS place
        FROM ledger WHERE data_type = 'MESSAGES')
    UNION ALL BY NAME
    SELECT a.*, n_messages, true AS saved
    FROM latest_session_acks a JOIN ledger USING (processor_name, processor_version, interval_start)
    WHERE data_type = 'MESSAGES'
)
SELECT processor_name, processor_version, interval_start, session_alias, direction, sequence, ts,
    coalesce(arg_max(running_count, batch_no) OVER (
        PARTITION BY processor_name, processor_version, interval_start), n_messages) AS n_messages,
    saved
FROM entries WHERE session_alias IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY processor_name, processor_version, interval_start, session_alias
    ORDER BY saved DESC, place DESC) = 1
