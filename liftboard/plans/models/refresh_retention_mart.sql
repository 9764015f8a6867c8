WITH visits AS (
    SELECT loads.load_batch, analysis_id, event_date,
        min(event_date) OVER (PARTITION BY loads.load_batch, analysis_id) AS cohort_date
    FROM (SELECT DISTINCT load_batch FROM raw_events) loads
    JOIN ${realty_events} e ON e.load_batch <= loads.load_batch
    WHERE user_type IN ('registered', 'cookie')
)
SELECT load_batch, cohort_date,
    (event_date - cohort_date)::INT AS days_since_cohort,
    count(DISTINCT analysis_id) AS n_active_users,
    cohort_size,
    n_active_users / cohort_size AS retention_rate
FROM (SELECT *, count(DISTINCT analysis_id) OVER (PARTITION BY load_batch, cohort_date) AS cohort_size FROM visits)
GROUP BY load_batch, cohort_date, event_date, cohort_size
