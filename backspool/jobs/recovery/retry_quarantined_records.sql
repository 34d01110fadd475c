SELECT session_alias, direction, sequence, ts, 1 AS n_retries,
    if(body = '', NULL, '1.1') AS released_by, if(body = '', 'ValueError: a body is empty', NULL) AS error
FROM batched_messages
WHERE NOT ends_with(body, '}')
