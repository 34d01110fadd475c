WITH winners AS (
    SELECT * FROM wire_events WHERE event_id <> '' AND start_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY envelope_id) = 1
), numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY interval_start ORDER BY start_ts, nanos, event_id) AS row_no
    FROM winners JOIN hourly ON start_ts >= interval_start AND start_ts < interval_end
)
SELECT interval_start, (row_no - 1) // 300 AS batch_no, count(*) AS n_records,
    arg_min(event_id, row_no) AS first_id, arg_max(event_id, row_no) AS last_id,
    count(*) FILTER (NOT successful) AS n_failed
FROM numbered GROUP BY ALL
