SELECT month, region,
    count(DISTINCT tracked_user) AS mau,
    n_days::INT AS n_days,
    count(DISTINCT (tracked_user, event_date)) / n_days AS mean_dau,
    mean_dau / mau AS stickiness
FROM (
    SELECT *, date_trunc('month', event_date)::DATE AS month,
        count(DISTINCT event_date) OVER (PARTITION BY month) AS n_days
    FROM ${realty_events}
)
WHERE tracked_user IS NOT NULL
GROUP BY month, region, n_days
