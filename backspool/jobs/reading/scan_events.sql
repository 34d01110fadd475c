SELECT * FROM event_rows
WHERE start_ts >= TIMESTAMP '2024-03-04 00:30:00' AND start_ts < TIMESTAMP '2024-03-05 22:50:00'
