SELECT * EXCLUDE (nanos, received_at) FROM wire_messages
