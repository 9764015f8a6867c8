SELECT filter_id,
    CASE grain
        WHEN 'day' THEN event_date
        WHEN 'week' THEN date_trunc('week', event_date)::DATE
        ELSE date_trunc('month', event_date)::DATE
    END AS period_start,
    count(DISTINCT tracked_user) AS n_unique_users,
    count(COLUMNS('^n_'))
FROM ${realty_tallies} e, dashboard_filters f
WHERE grain IN ('day', 'week', 'month')
    AND event_date BETWEEN coalesce(date_from, event_date) AND coalesce(date_to, event_date)
    AND (categories IS NULL OR len(categories) = 0 OR list_contains(categories, category))
    AND (regions IS NULL OR len(regions) = 0 OR list_contains(regions, region))
    AND (f.device_type IS NULL OR f.device_type = e.device_type)
    AND (f.user_type IS NULL OR f.user_type = e.user_type)
GROUP BY ALL
