SELECT * EXCLUDE (running_count) FROM latest_session_acks
