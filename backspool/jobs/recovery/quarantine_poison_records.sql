SELECT session_alias, direction, sequence, interval_start, batch_no,
    if(ends_with(body, '}') IS FALSE, 'QUARANTINED', 'ACCEPTED') AS outcome,
    if(outcome = 'ACCEPTED', row_number() OVER (PARTITION BY interval_start, outcome ORDER BY row_no), NULL)
        AS accepted_no
FROM batched_messages
