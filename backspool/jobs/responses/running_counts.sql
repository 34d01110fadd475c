SELECT processor_name, processor_version, data_type, interval_start, batch_no, n_records, running_count
FROM calls
