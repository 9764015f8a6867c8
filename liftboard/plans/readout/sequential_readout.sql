WITH days AS (
    SELECT experiment_id, as_of_date, n_control + n_treatment AS n_units, z,
        (clickers_control + clickers_treatment) / nullif(n_units, 0) AS rate,
        nullif(rate * (1 - rate) * (1 / nullif(n_control, 0) + 1 / nullif(n_treatment, 0)), 0) AS noise,
        pow(mde_relative * rate, 2) AS prior,
        sqrt((noise + prior) / noise) * exp(-z * z * prior / (noise + prior) / 2) AS inverse_ratio
    FROM ${cumulative_daily_readout} JOIN experiments USING (experiment_id)
)
SELECT experiment_id, as_of_date, n_units, z,
    least(1, min(inverse_ratio) OVER (PARTITION BY experiment_id ORDER BY as_of_date)) AS anytime_p_value,
    anytime_p_value < 0.05 AS may_stop
FROM days
