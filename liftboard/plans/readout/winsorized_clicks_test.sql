WITH ranked AS (
    SELECT *,
        100 * count(*) OVER (PARTITION BY experiment_id ORDER BY n_clicks)
            >= 99 * count(*) OVER (PARTITION BY experiment_id) AS reached
    FROM ${experiment_units}
), samples AS (
    SELECT *, min(n_clicks) FILTER (reached) OVER (PARTITION BY experiment_id) AS p99_clicks,
        least(n_clicks, p99_clicks) AS value
    FROM ranked
)
SELECT experiment_id, p99_clicks, n_lowered, mean_control, mean_treatment, t, dof, p_value
FROM (SELECT experiment_id, p99_clicks, count(*) FILTER (value < n_clicks) AS n_lowered FROM samples GROUP BY ALL)
JOIN ${welch_test} USING (experiment_id)
