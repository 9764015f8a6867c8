SELECT ${analysis_id} AS analysis_id,
    min(experiment_group) AS experiment_group,
    min(is_registered) AS is_registered,
    min(COLUMNS(['user_type', 'device_type', 'os', 'region'])),
    max((event_type = 'listing_click')::INT) AS had_click,
    max((event_type = 'contact_seller')::INT) AS had_contact,
    count(*) FILTER (event_type = 'page_view') AS n_page_views,
    count(*) FILTER (event_type = 'listing_click') AS n_clicks,
    count(*) FILTER (event_type = 'contact_seller') AS n_contacts
FROM ${stg_autoparts_events}
WHERE experiment_group IN ('control', 'treatment') AND ${during_layout_test}
GROUP BY ALL
