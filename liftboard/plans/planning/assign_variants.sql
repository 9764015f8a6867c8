SELECT experiment_id, visitor_no,
    nullif(CASE user_type WHEN 'registered' THEN user_id WHEN 'cookie' THEN cookie_id END, ${no_id}) AS analysis_id,
    CASE
        WHEN analysis_id IS NULL THEN 'none'
        WHEN md5(concat_ws(':', length(experiment_id), experiment_id, length(analysis_id), analysis_id)) < '8'
            THEN 'treatment'
        ELSE 'control'
    END AS experiment_group
FROM experiments, visitors
