SELECT interval_start, event_id, start_ts,
    count(*) FILTER (behind) OVER (PARTITION BY interval_start) AS n_before
FROM (
    SELECT *, has_cursor AND (start_ts, event_id) <= (cursor_ts, cursor_event_id) AS behind
    FROM ledger JOIN event_rows ON start_ts >= interval_start AND start_ts < interval_end
    WHERE (processor_name, processor_version, data_type) = ('audit', '1.0', 'EVENTS')
      AND NOT processed)
QUALIFY NOT behind
