WITH accepted AS (
    SELECT event_id, make_timestamp(epoch_us(ts)) AS ts
    FROM (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY event_id) = 1
), numbered AS (
    SELECT event_id,
        time_bucket(INTERVAL 6 HOUR, ts, TIMESTAMP '2024-01-02 00:30:00') AS interval_start,
        row_number() OVER (PARTITION BY interval_start ORDER BY ts, event_id) AS row_no
    FROM accepted WHERE ts >= TIMESTAMP '2024-01-02 00:30:00' AND ts < TIMESTAMP '2024-01-28 17:00:00'
)
SELECT interval_start,
    least(interval_start + INTERVAL 6 HOUR, TIMESTAMP '2024-01-28 17:00:00') AS interval_end,
    (row_no - 1) // 25 AS batch_no, count(*) AS n_records, arg_max(event_id, row_no) AS last_id,
    count(*) = 25 AS is_full, max(row_no) AS running_count
FROM numbered GROUP BY ALL
