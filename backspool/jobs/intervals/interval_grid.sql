SELECT processor_name, processor_version, data_type, interval_no,
    first_start + to_hours(interval_no) AS interval_start,
    least(interval_start + INTERVAL 1 HOUR, last_end) AS interval_end,
    interval_start + INTERVAL 1 HOUR > last_end AS clipped
FROM (
    SELECT processor_name, processor_version, data_type,
        min(interval_start) AS first_start, max(interval_end) AS last_end
    FROM ledger GROUP BY ALL
), unnest(range(date_diff('hour', first_start, last_end) + 1)) numbers(interval_no)
WHERE first_start + INTERVAL 1 HOUR <= last_end AND interval_start < last_end
