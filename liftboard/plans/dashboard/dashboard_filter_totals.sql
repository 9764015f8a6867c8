SELECT date_trunc('month', event_date)::DATE AS month,
    grouping(category, region, device_type, user_type)::INT AS total_mask,
    category, region, device_type, user_type,
    count(DISTINCT tracked_user) AS n_unique_users,
    count(COLUMNS('^n_'))
FROM ${realty_tallies}
GROUP BY month, CUBE (category, region, device_type, user_type)
