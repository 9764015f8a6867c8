WITH mart AS ${mart_realty_retention}, grid AS (
    SELECT cohort_date, cohort_size,
        unnest(range((SELECT max(cohort_date + days_since_cohort) FROM mart) - cohort_date + 1))::INT
            AS days_since_cohort
    FROM (SELECT DISTINCT cohort_date, cohort_size FROM mart)
)
SELECT cohort_date, days_since_cohort, cohort_size,
    coalesce(n_active_users, 0) AS n_active_users,
    1 - coalesce(retention_rate, 0) AS churn_rate
FROM grid LEFT JOIN mart USING (cohort_date, days_since_cohort, cohort_size)
