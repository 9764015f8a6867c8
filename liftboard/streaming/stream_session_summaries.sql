SELECT section, session_id,
    min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at,
    count(DISTINCT event_id) AS n_events,
    bool_or(event_type = 'listing_click') AS had_click,
    bool_or(event_type = 'contact_seller') AS had_contact,
    bool_or(event_type = 'favorite_add') AS had_favorite,
    bool_or(event_type = 'search') AS had_search,
    bool_or(event_type = 'filter_apply') AS had_filter,
    bool_or(event_type = 'listing_publish') AS had_publish
FROM raw_events
WHERE session_id <> ${no_id}
GROUP BY ALL
