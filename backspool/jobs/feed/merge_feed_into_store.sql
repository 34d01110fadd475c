SELECT *, 'STORE' AS origin FROM message_rows
UNION ALL
SELECT session_alias, direction, sequence, ts, message_type, body, received_at, 'FEED'
FROM wire_messages ANTI JOIN message_rows USING (session_alias, direction, sequence)
WHERE session_alias <> '' AND direction <> '' AND sequence IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_alias, direction, sequence ORDER BY envelope_id) = 1
