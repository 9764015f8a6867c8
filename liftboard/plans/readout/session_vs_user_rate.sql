WITH units AS (
    SELECT experiment_id, experiment_group, analysis_id,
        count(DISTINCT session_id) AS m,
        count(DISTINCT session_id) FILTER (event_type = 'listing_click') AS k
    FROM ${unit_events}
    GROUP BY ALL
)
SELECT experiment_id, experiment_group, count(*) AS n_units, sum(m)::BIGINT AS n_sessions, session_rate,
    avg((k > 0)::INT) AS user_rate,
    avg(1 - pow(1 - session_rate, m)) AS expected_user_rate
FROM (
    SELECT *, sum(k) OVER arm / sum(m) OVER arm AS session_rate
    FROM units
    WINDOW arm AS (PARTITION BY experiment_id, experiment_group)
)
GROUP BY experiment_id, experiment_group, session_rate
