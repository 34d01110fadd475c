WITH RECURSIVE walks AS (
    SELECT start_ts AS failure_ts, [event_id] AS path, parent_event_id AS next, successful
    FROM event_rows WHERE NOT successful
    UNION ALL
    SELECT failure_ts, list_append(path, next), e.parent_event_id, e.successful
    FROM walks JOIN event_rows e ON e.event_id = next WHERE next NOT IN path
)
SELECT path[-1] AS event_id, count(*) AS n_failed, min(failure_ts) AS first_failure_ts,
    min(len(path) - 1)::INT AS distance
FROM walks WHERE successful IS NOT FALSE GROUP BY ALL
