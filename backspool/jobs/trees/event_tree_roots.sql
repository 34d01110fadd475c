WITH RECURSIVE walks AS (
    SELECT event_id, [event_id] AS path, parent_event_id AS next FROM event_rows
    UNION ALL
    SELECT w.event_id, list_append(path, next), e.parent_event_id
    FROM walks w JOIN event_rows e ON e.event_id = next WHERE next NOT IN path
)
SELECT event_id,
    CASE WHEN next IS NULL THEN 'ROOTED' WHEN next IN path THEN 'CYCLIC' ELSE 'ORPHANED' END AS status,
    if(status = 'CYCLIC', NULL, path[-1]) AS top_event_id,
    if(status = 'CYCLIC', NULL, len(path) - 1)::INT AS depth
FROM walks QUALIFY len(path) = max(len(path)) OVER (PARTITION BY event_id)
