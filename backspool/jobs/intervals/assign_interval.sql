SELECT event_id, start_ts, interval_no, interval_start, interval_end FROM batched_events
