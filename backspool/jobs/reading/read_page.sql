SELECT row_number() OVER (ORDER BY start_ts, event_id) AS row_no, event_id, start_ts, event_type, body
FROM event_rows
WHERE start_ts < TIMESTAMP '2024-03-05 22:50:00'
  AND (start_ts, event_id) > (TIMESTAMP '2024-03-04 14:00:00', 'chk-8')
QUALIFY row_no <= 300
