WITH pool AS (
    SELECT CASE user_type WHEN 'registered' THEN user_id WHEN 'cookie' THEN cookie_id END AS analysis_id,
        bool_or(user_type = 'registered') AS registered,
        min(nullif(cookie_id, ${no_id})) AS first_cookie
    FROM visitors
    GROUP BY ALL
), arrivals AS (
    SELECT experiment_id, analysis_id, min(event_timestamp) AS assigned_at
    FROM ${dated_events} JOIN experiments USING (section)
    WHERE event_timestamp BETWEEN starts_at AND ends_at AND analysis_id <> ${no_id}
    GROUP BY ALL
), keyed AS (
    SELECT *, concat_ws(':', length(experiment_id), experiment_id, length(analysis_id), analysis_id) AS key
    FROM arrivals JOIN pool USING (analysis_id)
)
SELECT md5('10:assignment:' || key)::UUID::VARCHAR AS assignment_id,
    experiment_id,
    analysis_id,
    if(registered, analysis_id, ${no_id}) AS user_id,
    coalesce(first_cookie, ${no_id}) AS cookie_id,
    if(md5(key) < '8', 'treatment', 'control') AS experiment_group,
    assigned_at
FROM keyed
