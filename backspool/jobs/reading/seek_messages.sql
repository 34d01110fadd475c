SELECT session_alias, direction, sequence, ts, message_type, body
FROM message_places
WHERE ts >= TIMESTAMP '2024-03-04 00:30:00' AND ts < TIMESTAMP '2024-03-05 22:50:00'
  AND place > (
    SELECT coalesce(arg_max(place, sequence), 0) FROM message_places
    WHERE session_alias = 'gateway-main' AND direction = 'IN' AND ts < TIMESTAMP '2024-03-05 09:00:00')
