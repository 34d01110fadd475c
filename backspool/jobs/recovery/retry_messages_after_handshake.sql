SELECT interval_start, session_alias, if(broken IS NULL, 1, 2) AS attempts, count(*) AS n_messages,
    count(*) + count(*) FILTER (batch_no <= broken) AS n_deliveries
FROM (
    SELECT *,
        min(batch_no) FILTER (message_type = 'Restart') OVER (PARTITION BY interval_start) AS broken
    FROM batched_messages)
GROUP BY ALL
