WITH traffic AS (
    SELECT experiment_id,
        ${clicker_share} AS baseline_rate,
        count(DISTINCT (tracked_user, event_date)) / count(DISTINCT event_date) AS mean_daily_users
    FROM ${dated_events} JOIN experiments USING (section)
    WHERE tracked_user IS NOT NULL AND event_timestamp >= starts_at - INTERVAL 28 DAYS AND event_timestamp < starts_at
    GROUP BY experiment_id
)
SELECT experiment_id, baseline_rate, mean_daily_users,
    ${sample_size_per_arm} AS n_per_arm,
    n_per_arm / (0.5 * mean_daily_users) AS days_needed,
    if(days_needed < 28, 28, ceil(days_needed / 7) * 7)::BIGINT AS planned_days,
    epoch(ends_at) - epoch(starts_at) >= planned_days * 86400 AS long_enough
FROM experiments LEFT JOIN traffic USING (experiment_id)
