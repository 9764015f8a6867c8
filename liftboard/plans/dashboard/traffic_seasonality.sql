SELECT section, month_no, weekday_name,
    hour(event_timestamp)::INT AS hour_of_day,
    n_days::INT AS n_days,
    count(*) FILTER (event_type = 'page_view') AS n_page_views,
    count(*) FILTER (event_type = 'listing_click') AS n_clicks,
    n_page_views / n_days AS views_per_day,
    n_clicks / nullif(n_page_views, 0) AS ctr
FROM (
    SELECT *, month(event_date)::INT AS month_no, dayname(event_date) AS weekday_name,
        count(DISTINCT event_date) OVER (PARTITION BY section, month_no, weekday_name) AS n_days
    FROM ${dated_events}
)
GROUP BY section, month_no, weekday_name, hour_of_day, n_days
