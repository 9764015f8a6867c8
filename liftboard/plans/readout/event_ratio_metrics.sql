SELECT experiment_id, experiment_group,
    count(DISTINCT analysis_id) AS n_units,
    count(*) FILTER (event_type = 'page_view') AS n_page_views,
    count(*) FILTER (event_type = 'listing_click') AS n_clicks,
    count(*) FILTER (event_type = 'contact_seller') AS n_contacts,
    n_clicks / nullif(n_page_views, 0) AS clicks_per_view,
    n_contacts / nullif(n_clicks, 0) AS contacts_per_click
FROM ${unit_events}
GROUP BY experiment_id, experiment_group
