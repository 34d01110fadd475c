SELECT data_type, lag_minutes, count(ts) AS n_records, count(*) FILTER (lost) AS n_lost,
    count(DISTINCT interval_start) FILTER (lost) AS n_intervals_hit,
    n_lost / nullif(n_records, 0) AS lost_share
FROM (
    SELECT *, time_bucket(INTERVAL 1 HOUR, ts, TIMESTAMP '2024-03-04 00:30:00') AS interval_start,
        stored_at > interval_start + to_minutes(60 + lag_minutes) AS lost
    FROM (
        SELECT data_type, unnest([0, 1, 5, 15, 60, 360]) AS lag_minutes
        FROM (VALUES ('EVENTS'), ('MESSAGES')) kinds(data_type))
    LEFT JOIN (SELECT * FROM record_rows WHERE ts >= TIMESTAMP '2024-03-04 00:30:00')
        USING (data_type))
GROUP BY data_type, lag_minutes
