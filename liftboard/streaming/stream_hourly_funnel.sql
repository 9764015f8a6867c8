SELECT section, date_trunc('hour', event_timestamp) AS hour_start,
    count(*) AS n_events,
    count(*) FILTER (event_type = 'page_view') AS n_page_views,
    count(*) FILTER (event_type = 'listing_click') AS n_clicks,
    count(*) FILTER (event_type = 'contact_seller') AS n_contacts,
    n_clicks / nullif(n_page_views, 0) AS ctr,
    n_contacts / nullif(n_clicks, 0) AS contact_rate
FROM (SELECT DISTINCT event_id, event_timestamp, section, event_type FROM raw_events)
GROUP BY section, hour_start
