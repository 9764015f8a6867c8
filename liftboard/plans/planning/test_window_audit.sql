SELECT window_id,
    dayname(start_date) AS start_weekday,
    dayname(end_date) AS end_weekday,
    (end_date - start_date)::INT AS n_days,
    n_days > 0 AND n_days % 7 = 0 AS whole_weeks,
    count(event_id) AS n_events,
    count(DISTINCT event_date)::INT AS days_covered,
    min(event_timestamp) AS first_event_at,
    max(event_timestamp) AS last_event_at,
    n_days > 0 AND n_days = days_covered AS fully_covered
FROM test_windows w
LEFT JOIN ${dated_events} e ON e.section = w.section AND event_date >= start_date AND event_date < end_date
GROUP BY window_id, start_date, end_date
