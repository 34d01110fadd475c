WITH retried AS (
    SELECT * FROM deployed
    ANTI JOIN (
        SELECT * REPLACE (make_timestamp(epoch_us(interval_start)) AS interval_start)
        FROM processor_identities WHERE (new_name, new_version) <> (processor_name, processor_version)
    ) USING (processor_name, processor_version, data_type, interval_start)
    WHERE NOT processed
)
SELECT processor_name, processor_version, data_type, interval_start,
    row_number() OVER (
        PARTITION BY processor_name, processor_version, data_type, interval_start
        ORDER BY ts, event_id, session_alias, direction, sequence) AS row_no,
    concat_ws(':', event_id, session_alias, direction, sequence) AS record_id, ts AS record_ts
FROM retried JOIN record_rows USING (data_type)
WHERE ts >= interval_start AND ts < interval_end
  AND (NOT has_cursor OR (ts, event_id) > (cursor_ts, cursor_event_id))
