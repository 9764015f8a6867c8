WITH deliveries AS (
    SELECT event_date, event_id,
        floor((event_date - DATE '2026-03-02') / 10)::INT + 1 AS due_batch,
        min(load_batch) OVER (PARTITION BY event_date, event_id) AS arrived
    FROM ${dated_events}
)
SELECT event_date, due_batch,
    count(DISTINCT event_id) AS n_events,
    count(DISTINCT event_id) FILTER (arrived > due_batch) AS n_late,
    n_late / n_events AS late_share,
    max(greatest(arrived - due_batch, 0)) AS max_batches_late,
    count(*) - n_events AS n_redelivered_rows
FROM deliveries
GROUP BY event_date, due_batch
