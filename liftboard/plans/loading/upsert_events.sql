SELECT * EXCLUDE (load_batch),
    min(load_batch) OVER deliveries AS first_batch,
    max(load_batch) OVER deliveries AS last_batch,
    count(*) OVER deliveries AS n_deliveries
FROM raw_events
WINDOW deliveries AS (PARTITION BY event_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY load_batch DESC, event_timestamp DESC, section DESC, event_type DESC, user_type DESC,
        is_registered DESC, user_id DESC, cookie_id DESC, fingerprint_id DESC, session_id DESC,
        category DESC NULLS LAST, listing_id DESC, device_type DESC NULLS LAST, os DESC NULLS LAST,
        region DESC NULLS LAST
)
