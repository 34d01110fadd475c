WITH totals AS (
    SELECT processor_name, processor_version, data_type, count(*) AS n_intervals,
        count(*) FILTER (NOT processed) AS n_unprocessed,
        min(interval_start) AS first_start, max(interval_end) AS frontier
    FROM ledger GROUP BY ALL
), candidates AS (
    SELECT totals.*, unnest([first_start, interval_end]) AS instant
    FROM totals JOIN ledger USING (processor_name, processor_version, data_type)
)
SELECT c.* EXCLUDE (instant), min(instant) AS done_until
FROM candidates c
ANTI JOIN (SELECT * FROM ledger WHERE processed) l
  ON l.processor_name = c.processor_name AND l.processor_version = c.processor_version
 AND l.data_type = c.data_type AND l.interval_start <= instant AND instant < l.interval_end
WHERE instant >= first_start
GROUP BY ALL
