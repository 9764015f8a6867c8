-- The realty events with a column per dashboard count: 1 where the event counts, else null.
SELECT *,
    if(event_type = 'page_view', 1, NULL) AS n_page_views,
    if(event_type = 'listing_click', 1, NULL) AS n_listing_clicks,
    if(event_type = 'contact_seller', 1, NULL) AS n_contacts,
    if(event_type = 'favorite_add', 1, NULL) AS n_favorites,
    if(event_type = 'search', 1, NULL) AS n_searches,
    if(event_type = 'filter_apply', 1, NULL) AS n_filters,
    if(event_type = 'listing_publish', 1, NULL) AS n_publishes
FROM ${realty_events}
