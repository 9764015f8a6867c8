WITH traffic AS (
    SELECT count(DISTINCT tracked_user) AS n_users,
        ${clicker_share} AS baseline_rate,
        count(DISTINCT (tracked_user, event_date)) FILTER (tracked_user IS NOT NULL) / 28 AS mean_daily_users,
        count(*) FILTER (event_type = 'contact_seller') / 28 * 0.05 * 10 AS extra_revenue_per_day,
        0.05 AS mde_relative
    FROM ${baseline_events}
    WHERE section = 'autoparts'
)
SELECT n_users, baseline_rate,
    ${sample_size_per_arm} AS n_per_arm,
    2 * n_per_arm AS n_total,
    mean_daily_users,
    n_per_arm / nullif(0.5 * mean_daily_users, 0) AS days_needed,
    if(days_needed < 28, 28, ceil(days_needed / 7) * 7)::BIGINT AS planned_days,
    extra_revenue_per_day,
    600000 / nullif(extra_revenue_per_day, 0) AS payback_days
FROM traffic
