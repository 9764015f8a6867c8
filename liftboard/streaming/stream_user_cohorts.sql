SELECT analysis_id, cohort_date,
    max(event_date) AS last_active_date,
    count(DISTINCT event_date)::INT AS n_active_days,
    bool_or(event_date = cohort_date + 7) AS returned_d7,
    bool_or(event_date = cohort_date + 30) AS returned_d30
FROM (SELECT *, min(event_date) OVER (PARTITION BY analysis_id) AS cohort_date FROM ${realty_visits})
GROUP BY analysis_id, cohort_date
