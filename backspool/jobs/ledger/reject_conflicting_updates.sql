WITH RECURSIVE turns AS MATERIALIZED (
    SELECT u.*, l.last_update AS initial, min(update_id) OVER same_key AS key_id,
        row_number() OVER (same_key ORDER BY update_id) AS turn
    FROM updates u LEFT JOIN ledger l USING (processor_name, processor_version, data_type, interval_start)
    WINDOW same_key AS (PARTITION BY processor_name, processor_version, data_type, interval_start)
), states AS (
    SELECT key_id, turn, initial AS found FROM turns WHERE turn = 1
    UNION ALL
    SELECT key_id, turn + 1, if(previous_update IS NOT DISTINCT FROM found, last_update, found)
    FROM states JOIN turns USING (key_id, turn)
)
SELECT update_id, processor_name, processor_version, data_type, interval_start,
    CASE WHEN previous_update IS NULL THEN if(found IS NULL, 'CREATED', 'EXISTS')
         WHEN found IS NULL THEN 'MISSING'
         WHEN found = previous_update THEN 'APPLIED' ELSE 'CONFLICT' END AS outcome,
    if(outcome IN ('CREATED', 'APPLIED'), last_update, found) AS current_update
FROM turns JOIN states USING (key_id, turn)
