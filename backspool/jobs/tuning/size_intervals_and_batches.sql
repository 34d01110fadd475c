WITH intervals AS (
    SELECT *, unnest(range(TIMESTAMP '2024-03-04 00:30:00', TIMESTAMP '2024-03-05 22:50:00',
        to_minutes(length_minutes))) AS interval_start
    FROM (VALUES ('EVENTS'), ('MESSAGES')) kinds(data_type),
        (VALUES (10), (60), (360)) lengths(length_minutes)
), loads AS (
    SELECT i.*, count(ts) AS n
    FROM intervals i
    LEFT JOIN (SELECT * FROM record_rows WHERE ts < TIMESTAMP '2024-03-05 22:50:00') r
      ON r.data_type = i.data_type
     AND ts >= interval_start AND ts < interval_start + to_minutes(length_minutes)
    GROUP BY ALL
)
SELECT data_type, length_minutes, batch_size, count(*) AS n_intervals,
    count(*) FILTER (n = 0) AS n_empty, max(n) AS max_records,
    sum(ceil(n / batch_size))::BIGINT AS n_batches, count(*) FILTER (n % batch_size > 0) AS n_short
FROM loads, (VALUES (300), (500)) sizes(batch_size) GROUP BY ALL
