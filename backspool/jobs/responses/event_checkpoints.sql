SELECT * FROM latest_event_acks
