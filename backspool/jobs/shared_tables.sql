-- Tables shared by the jobs' SQL: the inputs without copies and with times as plain UTC
-- timestamps, and the standard replay's intervals, batches and valid acks, and the intervals
-- that each deployed job owes.
WITH event_rows AS (
    SELECT DISTINCT * REPLACE (
        make_timestamp(epoch_us(start_ts)) AS start_ts,
        make_timestamp(epoch_us(end_ts)) AS end_ts,
        make_timestamp(epoch_us(stored_at)) AS stored_at)
    FROM stored_events
), message_rows AS (
    SELECT DISTINCT * REPLACE (
        make_timestamp(epoch_us(ts)) AS ts,
        make_timestamp(epoch_us(stored_at)) AS stored_at)
    FROM stored_messages
), record_rows AS (
    SELECT 'EVENTS' AS data_type, start_ts AS ts, event_id, body, stored_at, event_type AS record_type
    FROM event_rows
    UNION ALL BY NAME
    SELECT 'MESSAGES' AS data_type, ts, session_alias, direction, sequence, body, stored_at,
        message_type AS record_type
    FROM message_rows
), ledger AS (
    SELECT * REPLACE (
            make_timestamp(epoch_us(interval_start)) AS interval_start,
            make_timestamp(epoch_us(interval_end)) AS interval_end,
            make_timestamp(epoch_us(last_update)) AS last_update),
        make_timestamp(epoch_us(last_event.start_ts)) AS cursor_ts,
        last_event.event_id AS cursor_event_id,
        data_type = 'EVENTS' AND last_event.start_ts IS NOT NULL
            AND last_event.event_id IS NOT NULL AS has_cursor
    FROM interval_ledger
), deployed AS (
    SELECT * FROM ledger SEMI JOIN job_settings USING (processor_name, processor_version)
), updates AS (
    SELECT DISTINCT * REPLACE (
        make_timestamp(epoch_us(interval_start)) AS interval_start,
        make_timestamp(epoch_us(interval_end)) AS interval_end,
        make_timestamp(epoch_us(last_update)) AS last_update,
        make_timestamp(epoch_us(previous_update)) AS previous_update)
    FROM ledger_updates
), newest_writes AS (
    SELECT * FROM (SELECT * FROM ledger UNION ALL BY NAME SELECT * FROM updates)
    QUALIFY row_number() OVER (
        PARTITION BY processor_name, processor_version, data_type, interval_start
        ORDER BY last_update DESC, update_id DESC NULLS FIRST) = 1
), event_log AS (
    SELECT * REPLACE (make_timestamp(epoch_us(interval_start)) AS interval_start),
        sum(n_records) OVER (
            PARTITION BY processor_name, processor_version, interval_start ORDER BY batch_no
        )::BIGINT AS running_count
    FROM (SELECT DISTINCT * FROM event_responses)
), message_log AS (
    SELECT * REPLACE (make_timestamp(epoch_us(interval_start)) AS interval_start),
        sum(n_records) OVER (
            PARTITION BY processor_name, processor_version, interval_start ORDER BY batch_no
        )::BIGINT AS running_count
    FROM (SELECT DISTINCT * FROM message_responses)
), calls AS (
    SELECT *, (epoch_us(responded_at) - epoch_us(sent_at)) / 1000 AS ms
    FROM (
        SELECT 'EVENTS' AS data_type, * EXCLUDE (first_id, last_id, ack_id), ack_id IS NOT NULL AS acked
        FROM event_log
        UNION ALL
        SELECT 'MESSAGES', * EXCLUDE (first_id, last_id, ack_id), ack_id IS NOT NULL
        FROM message_log)
), event_acks AS (
    SELECT r.processor_name, r.processor_version, r.interval_start, r.batch_no,
        a.start_ts AS cursor_ts, a.event_id AS cursor_event_id, r.running_count
    FROM event_log r
    JOIN event_rows f ON f.event_id = r.first_id
    JOIN event_rows a ON a.event_id = r.ack_id
    JOIN event_rows l ON l.event_id = r.last_id
    WHERE r.handshake_required IS NOT TRUE
      AND (f.start_ts, f.event_id) <= (a.start_ts, a.event_id)
      AND (a.start_ts, a.event_id) <= (l.start_ts, l.event_id)
), latest_event_acks AS (
    SELECT * FROM event_acks
    QUALIFY batch_no = max(batch_no) OVER (
        PARTITION BY processor_name, processor_version, interval_start)
), message_places AS (
    SELECT {session_alias: session_alias, direction: direction, sequence: sequence} AS id, *,
        row_number() OVER (ORDER BY ts, session_alias, direction, sequence) AS place
    FROM message_rows
), message_acks AS (
    SELECT r.processor_name, r.processor_version, r.interval_start, r.batch_no,
        a.session_alias, a.direction, a.sequence, a.ts, r.running_count
    FROM message_log r
    JOIN message_places f ON f.id = r.first_id
    JOIN message_places a ON a.id = r.ack_id
    JOIN message_places l ON l.id = r.last_id
    WHERE r.handshake_required IS NOT TRUE AND least(a.place - f.place, l.place - a.place) >= 0
), latest_session_acks AS (
    SELECT processor_name, processor_version, interval_start, session_alias, direction, sequence,
        date_trunc('second', ts) AS ts, batch_no, running_count
    FROM message_acks
    QUALIFY batch_no = max(batch_no) OVER (
        PARTITION BY processor_name, processor_version, interval_start, session_alias)
), wire_events AS (
    SELECT envelope_id, event.event_id.id AS event_id, coalesce(event.start_ts.nanos, 0) AS nanos,
        CASE WHEN event.start_ts.seconds BETWEEN 0 AND 253402300799 AND nanos BETWEEN 0 AND 999999999
             THEN make_timestamp(event.start_ts.seconds * 1000000 + nanos // 1000) END AS start_ts,
        event.event_name, event.event_type, event.successful, event.body
    FROM feed_envelopes WHERE event IS NOT NULL
), wire_messages AS (
    SELECT envelope_id, message.message_id.connection_id.session_alias,
        message.message_id.direction, message.message_id.sequence,
        coalesce(message.ts.nanos, 0) AS nanos,
        CASE WHEN message.ts.seconds BETWEEN 0 AND 253402300799 AND nanos BETWEEN 0 AND 999999999
             THEN make_timestamp(message.ts.seconds * 1000000 + nanos // 1000) END AS ts,
        message.message_type, message.body, make_timestamp(epoch_us(received_at)) AS received_at
    FROM feed_envelopes WHERE message IS NOT NULL
), wire_outcomes AS (
    SELECT *,
        CASE WHEN len(list_filter(id, lambda piece: piece <> '')) < len(id) THEN 'NO_ID'
             WHEN record_ts IS NULL THEN 'BAD_TIME'
             WHEN envelope_id > min(envelope_id) OVER (PARTITION BY kind, id, record_ts IS NULL)
                 THEN 'DUPLICATE'
             ELSE 'LANDED' END AS outcome
    FROM (
        SELECT envelope_id, 'EVENT' AS kind, [event_id] AS id, start_ts AS record_ts, body
        FROM wire_events
        UNION
        SELECT envelope_id, 'MESSAGE', [session_alias, direction, sequence::VARCHAR], ts, body
        FROM wire_messages ANTI JOIN wire_events USING (envelope_id))
), hourly AS (
    SELECT n AS interval_no, TIMESTAMP '2024-03-04 00:30:00' + to_hours(n) AS interval_start,
        least(interval_start + INTERVAL 1 HOUR, TIMESTAMP '2024-03-05 22:50:00') AS interval_end
    FROM range(47) numbers(n)
), batched_events AS (
    SELECT *, row_number() OVER (PARTITION BY interval_start ORDER BY start_ts, event_id) AS row_no,
        (row_no - 1) // 300 AS batch_no
    FROM event_rows JOIN hourly ON start_ts >= interval_start AND start_ts < interval_end
), batched_messages AS (
    SELECT *, row_number() OVER (
            PARTITION BY interval_start ORDER BY ts, session_alias, direction, sequence) AS row_no,
        (row_no - 1) // 300 AS batch_no
    FROM message_rows JOIN hourly ON ts >= interval_start AND ts < interval_end
), time_units(unit, nanos) AS (
    VALUES ('NANOS', 1), ('MICROS', 1000), ('MILLIS', 1000000), ('SECONDS', 1000000000),
        ('MINUTES', 60000000000), ('HOURS', 3600000000000), ('HALF_DAYS', 43200000000000),
        ('DAYS', 86400000000000)
), checked_jobs AS (
    SELECT job_id, processor_name, processor_version, job_type AS data_type, range_start, range_end,
        length_seconds, size AS batch_size,
        ((lag_nanos - (lag_nanos % 1000000 + 1000000) % 1000000) // 1000000)::BIGINT AS lag_ms,
        ((stale_nanos - (stale_nanos % 1000000 + 1000000) % 1000000) // 1000000)::BIGINT AS stale_ms,
        CASE WHEN job_name IS NULL THEN 'NAME'
             WHEN range_start IS NULL THEN 'FROM'
             WHEN to_text IS NOT NULL AND range_end IS NULL THEN 'TO'
             WHEN coalesce(length_seconds, 0) = 0 THEN 'LENGTH'
             WHEN job_type NOT IN ('EVENTS', 'MESSAGES') THEN 'TYPE'
             WHEN epoch_us(range_end) - epoch_us(range_start) < length_seconds::HUGEINT * 1000000
                 THEN 'RANGE'
             WHEN size <= 0 THEN 'BATCH'
             WHEN lag_nanos IS NULL OR stale_nanos IS NULL THEN 'UNIT' END AS error
    FROM (
        SELECT j.*, coalesce(data_type, 'EVENTS') AS job_type, coalesce(batch_size, 300) AS size,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z' AS instant,
            if(regexp_full_match(from_text, instant),
                try_cast(rtrim(from_text, 'Z')[:26] AS TIMESTAMP), NULL) AS range_start,
            if(regexp_full_match(to_text, instant),
                try_cast(rtrim(to_text, 'Z')[:26] AS TIMESTAMP), NULL) AS range_end,
            translate(coalesce(length_text, 'PT1H'), 'pdthms', 'PDTHMS') AS duration,
            if(regexp_full_match(duration, 'P(\d+D)?(T(\d+H)?(\d+M)?(\d+S)?)?') AND duration[-1] <> 'T',
                try_cast(('0' || regexp_extract(duration, '(\d+)D', 1))::HUGEINT * 86400
                    + ('0' || regexp_extract(duration, '(\d+)H', 1))::HUGEINT * 3600
                    + ('0' || regexp_extract(duration, '(\d+)M', 1))::HUGEINT * 60
                    + ('0' || regexp_extract(duration, '(\d+)S', 1))::HUGEINT AS BIGINT),
                NULL) AS length_seconds,
            coalesce(lag_amount, 1) * lag_units.nanos::HUGEINT AS lag_nanos,
            coalesce(stale_amount, 1) * stale_units.nanos::HUGEINT AS stale_nanos
        FROM job_settings j
        LEFT JOIN time_units lag_units ON lag_units.unit = coalesce(lag_unit, 'HOURS')
        LEFT JOIN time_units stale_units ON stale_units.unit = coalesce(stale_unit, 'HOURS'))
), accepted_jobs AS (
    SELECT *, epoch_us(range_start) AS from_us, epoch_us(range_end) AS to_us,
        length_seconds::HUGEINT * 1000000 AS length_us,
        epoch_us(TIMESTAMP '2024-03-06 00:00:00') - lag_ms::HUGEINT * 1000 AS horizon_us,
        epoch_us(TIMESTAMP '2024-03-06 00:00:00') - stale_ms::HUGEINT * 1000 AS stale_us
    FROM checked_jobs WHERE error IS NULL
), job_rows AS (
    SELECT *, epoch_us(interval_start) AS start_us, epoch_us(interval_end) AS end_us
    FROM accepted_jobs JOIN ledger USING (processor_name, processor_version, data_type)
    WHERE start_us >= from_us AND start_us < coalesce(to_us, horizon_us) AND from_us <= horizon_us
), job_frontiers AS (
    SELECT *, coalesce((SELECT max(end_us) FROM job_rows WHERE job_id = j.job_id), from_us) AS frontier_us
    FROM accepted_jobs j
), job_intervals AS (
    SELECT *, false AS is_new FROM job_rows
    WHERE NOT processed OR (to_us IS NOT NULL AND epoch_us(last_update) < stale_us)
    UNION ALL BY NAME
    SELECT job_id, data_type, batch_size, true AS is_new, false AS has_cursor,
        frontier_us + n * length_us AS start_us, least(start_us + length_us, to_us) AS end_us
    FROM job_frontiers,
        unnest(range(((least(horizon_us, to_us) - frontier_us) // length_us + 1)::BIGINT)) numbers(n)
    WHERE start_us < end_us AND end_us <= horizon_us
)
