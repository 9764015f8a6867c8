WITH traffic AS (
    SELECT date_trunc('month', event_date)::DATE AS month,
        count(DISTINCT tracked_user) AS mau,
        count(DISTINCT (tracked_user, event_date)) FILTER (tracked_user IS NOT NULL)
            / count(DISTINCT event_date) AS mean_dau,
        count(n_listing_clicks) / nullif(count(n_page_views), 0) AS click_conversion,
        count(n_contacts) / nullif(count(n_listing_clicks), 0) AS contact_conversion
    FROM ${realty_tallies}
    GROUP BY month
), cohorts AS (
    SELECT date_trunc('month', cohort_date)::DATE AS month,
        sum(n_active_users) FILTER (days_since_cohort = 7)
            / sum(cohort_size) FILTER (days_since_cohort = 7) AS retention_d7,
        sum(n_active_users) FILTER (days_since_cohort = 30)
            / sum(cohort_size) FILTER (days_since_cohort = 30) AS retention_d30
    FROM ${churn_curve}
    GROUP BY month
)
SELECT * FROM traffic LEFT JOIN cohorts USING (month)
