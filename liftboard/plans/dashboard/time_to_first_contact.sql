WITH users AS (
    SELECT section,
        date_trunc('week', min(event_timestamp))::DATE AS cohort_week,
        date_sub('second', min(event_timestamp), min(event_timestamp) FILTER (event_type = 'contact_seller')) AS wait
    FROM ${dated_events}
    WHERE tracked_user IS NOT NULL
    GROUP BY section, tracked_user
)
SELECT section, cohort_week,
    count(*) AS n_users,
    count(wait) AS n_contacted,
    n_contacted / n_users AS contacted_share,
    list(wait ORDER BY wait)[ceil(n_contacted * 0.5)::INT] AS median_seconds,
    list(wait ORDER BY wait)[ceil(n_contacted * 0.9)::INT] AS p90_seconds
FROM users
GROUP BY section, cohort_week
