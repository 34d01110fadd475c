SELECT processor_name, processor_version, interval_start, event_id, start_ts, stored_at
FROM deployed JOIN event_rows ON start_ts >= interval_start AND start_ts < interval_end
WHERE has_cursor AND (start_ts, event_id) <= (cursor_ts, cursor_event_id) AND stored_at > last_update
