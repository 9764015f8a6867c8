WITH sizes AS (
    SELECT experiment_id,
        least(n_control, n_treatment) AS n_per_arm,
        ctr_control AS p,
        CASE WHEN n_per_arm > 0 AND p > 0 AND p < 1 THEN sqrt(2 * p * (1 - p) / n_per_arm) END AS error,
        p * mde_relative / error - 1.959963984540054 AS z
    FROM ${experiment_comparison}
)
SELECT experiment_id, n_per_arm, p AS baseline_rate,
    (1.959963984540054 + 1.2815515655446004) * error / p AS detectable_lift,
    0.5 + sign(z) * (1 - ${normal_p_value}) / 2 AS power
FROM sizes
