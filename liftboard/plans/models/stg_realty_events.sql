SELECT * EXCLUDE (section, load_batch) FROM raw_events WHERE section = 'realty'
