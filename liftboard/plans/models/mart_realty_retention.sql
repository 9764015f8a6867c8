WITH visits AS (
    SELECT analysis_id, event_date, min(event_date) OVER (PARTITION BY analysis_id) AS cohort_date
    FROM ${realty_events}
    WHERE user_type IN ('registered', 'cookie')
)
SELECT cohort_date,
    (event_date - cohort_date)::INT AS days_since_cohort,
    count(DISTINCT analysis_id) AS n_active_users,
    cohort_size,
    n_active_users / cohort_size AS retention_rate
FROM (SELECT *, count(DISTINCT analysis_id) OVER (PARTITION BY cohort_date) AS cohort_size FROM visits)
GROUP BY cohort_date, event_date, cohort_size
