WITH checkpoints AS (
    SELECT processor_name, processor_version, entry.session_alias,
        make_timestamp(epoch_us(max(entry.ts))) AS checkpoint_ts
    FROM (SELECT *, unnest(last_messages) AS entry FROM ledger WHERE data_type = 'MESSAGES')
    WHERE entry.session_alias IS NOT NULL AND entry.ts IS NOT NULL GROUP BY ALL
)
SELECT processor_name, processor_version, session_alias, checkpoint_ts, max(ts) AS newest_ts,
    count(*) FILTER (date_trunc('second', ts) > checkpoint_ts) AS n_behind
FROM checkpoints LEFT JOIN message_rows USING (session_alias) GROUP BY ALL
