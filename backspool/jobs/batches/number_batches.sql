SELECT session_alias, direction, sequence, interval_start, row_no, batch_no FROM batched_messages
