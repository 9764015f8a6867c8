WITH counts AS (
    SELECT section, device_type, n_days,
        count(*) FILTER (event_type = 'page_view') AS n_views,
        count(*) FILTER (event_type = 'listing_click') AS n_clicks,
        count(*) FILTER (event_type = 'contact_seller') AS n_contacts
    FROM (SELECT *, count(DISTINCT event_date) OVER (PARTITION BY section) AS n_days FROM ${dated_events})
    GROUP BY ALL
)
SELECT section, device_type,
    n_views / n_days AS views_per_day,
    n_clicks / nullif(n_views, 0) AS ctr,
    n_contacts / nullif(n_clicks, 0) AS contact_rate,
    views_per_day * ctr * 0.05 AS extra_clicks_per_day,
    extra_clicks_per_day * contact_rate AS extra_contacts_per_day,
    extra_contacts_per_day * 10 AS extra_revenue_per_day,
    600000 / nullif(extra_revenue_per_day, 0) AS payback_days
FROM counts
