-- Welch's test on column `value` of a table `samples`, which the including query defines.
WITH arms AS (
    SELECT experiment_id, experiment_group, count(*) AS n, avg(value) AS mean,
        CASE WHEN n < 2 THEN NULL WHEN min(value) = max(value) THEN 0 ELSE var_samp(value) / n END AS error
    FROM samples
    GROUP BY experiment_id, experiment_group
), compared AS (
    SELECT experiment_id,
        coalesce(max(n) FILTER (experiment_group = 'control'), 0) AS n_control,
        coalesce(max(n) FILTER (experiment_group = 'treatment'), 0) AS n_treatment,
        max(mean) FILTER (experiment_group = 'control') AS mean_control,
        max(mean) FILTER (experiment_group = 'treatment') AS mean_treatment,
        count(error) = 2 AND sum(error) > 0 AS defined,
        if(defined, (mean_treatment - mean_control) / sqrt(sum(error)), NULL) AS t,
        if(defined, pow(sum(error), 2) / sum(error * error / (n - 1)), NULL) AS dof
    FROM arms
    GROUP BY experiment_id
)
SELECT *, ${t_p_value} AS p_value FROM compared
