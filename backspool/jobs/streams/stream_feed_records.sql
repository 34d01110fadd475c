SELECT envelope_id, kind, array_to_string(id, ':') AS record_id, record_ts, body
FROM wire_outcomes WHERE outcome = 'LANDED'
