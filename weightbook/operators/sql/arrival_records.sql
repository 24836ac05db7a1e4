SELECT event_id, pos, n_records, input_file IS NOT NULL AS valid, input_file FROM (${announced_objects})
