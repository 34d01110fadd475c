SELECT * EXCLUDE (running_count) FROM latest_event_acks
