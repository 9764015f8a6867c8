SELECT * EXCLUDE (load_batch) FROM raw_events
