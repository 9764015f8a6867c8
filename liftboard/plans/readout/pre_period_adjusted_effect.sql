WITH earlier AS (
    SELECT experiment_id, analysis_id, count(DISTINCT event_date) AS click_days
    FROM ${dated_events} JOIN experiments USING (section)
    WHERE event_type = 'listing_click'
        AND event_timestamp >= starts_at - INTERVAL 28 DAYS AND event_timestamp < starts_at
    GROUP BY ALL
), units AS (
    SELECT experiment_id, experiment_group, had_click AS y, coalesce(click_days, 0) AS x,
        coalesce(covar_pop(x, y) OVER whole / nullif(var_pop(x) OVER whole, 0), 0) AS theta
    FROM ${experiment_units} LEFT JOIN earlier USING (experiment_id, analysis_id)
    WINDOW whole AS (PARTITION BY experiment_id)
), arms AS (
    SELECT experiment_id, if(experiment_group = 'treatment', 1, -1) AS direction, max(theta) AS theta,
        avg(y) AS raw_mean, var_samp(y) / count(*) AS raw_error,
        avg(y - theta * x) AS adjusted_mean, var_samp(y - theta * x) / count(*) AS adjusted_error
    FROM units
    GROUP BY experiment_id, direction
)
SELECT experiment_id, max(theta) AS theta,
    if(count(*) = 2, sum(direction * raw_mean), NULL) AS raw_effect,
    if(count(raw_error) = 2, sqrt(sum(raw_error)), NULL) AS raw_std_error,
    if(count(*) = 2, sum(direction * adjusted_mean), NULL) AS adjusted_effect,
    if(count(adjusted_error) = 2, sqrt(sum(adjusted_error)), NULL) AS adjusted_std_error
FROM arms
GROUP BY experiment_id
