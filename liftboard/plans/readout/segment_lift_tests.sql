WITH counts AS (
    SELECT experiment_id, dimension, level,
        count(*) FILTER (experiment_group = 'control') AS n_control,
        count(*) FILTER (experiment_group = 'treatment') AS n_treatment,
        count(*) FILTER (experiment_group = 'control' AND had_click = 1) AS clickers_control,
        count(*) FILTER (experiment_group = 'treatment' AND had_click = 1) AS clickers_treatment,
        (clickers_treatment * n_control / nullif(clickers_control * n_treatment, 0) - 1) * 100 AS lift_pct,
        ${pooled_z} AS z
    FROM ${unit_levels}
    WHERE dimension IN ('is_registered', 'device_type', 'region')
    GROUP BY experiment_id, dimension, level
), families AS (
    SELECT *, list_sort(list(p_value) FILTER (p_value IS NOT NULL) OVER (PARTITION BY experiment_id)) AS family
    FROM (SELECT *, ${normal_p_value} AS p_value FROM counts)
)
SELECT *, coalesce(q_value < 0.05, false) AS significant
FROM (
    SELECT experiment_id, dimension, level, n_control, n_treatment, lift_pct, p_value,
        list_min([p * len(family) / place FOR p, place IN family IF p >= p_value]) AS q_value
    FROM families
)
