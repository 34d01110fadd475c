SELECT * EXCLUDE (nanos) FROM wire_events
