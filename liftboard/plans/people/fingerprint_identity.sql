SELECT user_id, cookie_id, fingerprint_id,
    CASE
        WHEN user_id <> ${no_id} THEN user_id
        WHEN fingerprint_id = ${no_id} THEN cookie_id
        ELSE coalesce(min(nullif(cookie_id, ${no_id})) OVER (PARTITION BY fingerprint_id), cookie_id)
    END AS resolved_id,
    count(*) AS n_events
FROM raw_events
GROUP BY user_id, cookie_id, fingerprint_id
