WITH RECURSIVE halves AS (
    SELECT epoch_us(interval_start) AS lo, epoch_us(interval_end) AS hi, 0 AS depth,
        coalesce(list(epoch_us(ts)) FILTER (ts IS NOT NULL), []) AS times,
        (SELECT greatest(300, (count(*) + 999) // 1000) FROM batched_messages) AS most
    FROM hourly LEFT JOIN batched_messages USING (interval_start, interval_end) GROUP BY lo, hi
    UNION ALL
    SELECT half[1], half[2], depth + 1, list_filter(times, lambda t: t >= half[1] AND t < half[2]), most
    FROM (
        SELECT *, unnest([[lo, lo + (hi - lo) // 2], [lo + (hi - lo) // 2, hi]]) AS half
        FROM halves WHERE len(times) > most AND hi - lo > 1000000)
)
SELECT make_timestamp(lo) AS interval_start, make_timestamp(hi) AS interval_end, true AS processed,
    len(times) AS n_sent, (len(times) + 299) // 300 AS n_batches
FROM halves WHERE len(times) <= most OR hi - lo <= 1000000
