event_timestamp BETWEEN TIMESTAMP '2026-03-30 00:00:00' AND TIMESTAMP '2026-04-27 00:00:00'
