SELECT days_since_cohort,
    count(cohort_date) AS n_cohorts,
    coalesce(sum(cohort_size), 0)::BIGINT AS n_users,
    coalesce(sum(n_active_users), 0)::BIGINT AS n_retained,
    n_retained / nullif(n_users, 0) AS retention_rate
FROM (VALUES (7), (30)) wanted(days_since_cohort) LEFT JOIN ${churn_curve} USING (days_since_cohort)
GROUP BY days_since_cohort
