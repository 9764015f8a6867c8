SELECT *,
    n_listing_clicks / nullif(n_page_views, 0) AS click_conversion,
    n_contacts / nullif(n_listing_clicks, 0) AS contact_conversion
FROM (
    SELECT date_trunc('week', event_date)::DATE AS week_start, category,
        count(COLUMNS(['n_page_views', 'n_listing_clicks', 'n_contacts']))
    FROM ${realty_tallies}
    GROUP BY ALL
)
