SELECT load_batch,
    count(*) AS n_rows,
    (sum(count(*)) OVER (ORDER BY load_batch))::BIGINT AS n_rows_total,
    min(event_timestamp) AS first_event_at,
    max(event_timestamp) AS last_event_at
FROM raw_events
GROUP BY load_batch
