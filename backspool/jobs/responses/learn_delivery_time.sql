SELECT processor_name, data_type, count(*) AS n_calls,
    if(count(DISTINCT n_records) > 1, regr_intercept(ms, n_records), NULL) AS base_ms,
    if(count(DISTINCT n_records) > 1, regr_slope(ms, n_records), NULL) AS per_record_ms,
    base_ms + 300 * per_record_ms AS predicted_ms
FROM calls WHERE ms IS NOT NULL GROUP BY processor_name, data_type
