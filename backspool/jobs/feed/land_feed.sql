SELECT envelope_id, coalesce(kind, 'NONE') AS kind, coalesce(o.outcome, 'IGNORED') AS outcome,
    if(o.outcome IN ('LANDED', 'DUPLICATE'), record_ts, NULL) AS record_ts
FROM (SELECT DISTINCT envelope_id FROM feed_envelopes) LEFT JOIN wire_outcomes o USING (envelope_id)
