WITH groups AS (
    SELECT experiment_id, is_registered = 1 AS registered, experiment_group, avg(had_click) AS p, count(*) AS n
    FROM ${experiment_units}
    GROUP BY ALL
), effects AS (
    SELECT experiment_id,
        max(p) FILTER (registered AND experiment_group = 'treatment')
            - max(p) FILTER (registered AND experiment_group = 'control') AS effect_registered,
        max(p) FILTER (NOT registered AND experiment_group = 'treatment')
            - max(p) FILTER (NOT registered AND experiment_group = 'control') AS effect_unregistered,
        effect_unregistered - effect_registered AS effect_gap,
        if(count(*) = 4, sqrt(sum(p * (1 - p) / n)), NULL) AS std_error,
        effect_gap / nullif(std_error, 0) AS z
    FROM groups
    GROUP BY experiment_id
)
SELECT *, ${normal_p_value} AS p_value FROM effects
