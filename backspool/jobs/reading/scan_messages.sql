SELECT * FROM message_rows
WHERE ts >= TIMESTAMP '2024-03-04 00:30:00' AND ts < TIMESTAMP '2024-03-05 22:50:00'
