SELECT * FROM latest_session_acks
