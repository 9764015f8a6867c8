SELECT event_date,
    isodow(event_date)::INT AS day_of_week,
    (isodow(event_date) >= 6)::INT AS is_weekend,
    category, region, device_type, user_type,
    count(DISTINCT analysis_id) AS n_unique_users,
    count(COLUMNS('^n_'))
FROM ${realty_tallies}
GROUP BY ALL
