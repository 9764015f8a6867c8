SELECT 'search' IN types AS used_search,
    'filter_apply' IN types AS used_filter,
    count(*) AS n_sessions,
    count(*) FILTER (list_has_all(types, ['page_view'])) AS n_viewed,
    count(*) FILTER (list_has_all(types, ['page_view', 'listing_click'])) AS n_clicked,
    count(*) FILTER (list_has_all(types, ['page_view', 'listing_click', 'favorite_add'])) AS n_favorited,
    count(*) FILTER (list_has_all(types, ['page_view', 'listing_click', 'contact_seller'])) AS n_contacted,
    n_clicked / nullif(n_viewed, 0) AS click_rate,
    n_contacted / nullif(n_clicked, 0) AS contact_rate
FROM (SELECT list(event_type) AS types FROM ${realty_events} WHERE session_id <> ${no_id} GROUP BY session_id)
GROUP BY used_search, used_filter
