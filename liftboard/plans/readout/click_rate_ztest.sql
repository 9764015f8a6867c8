SELECT experiment_id, n_control, n_treatment, ctr_control, ctr_treatment, lift_pct, z, p_value, ci_low, ci_high,
    coalesce(p_value < 0.05, false) AS significant
FROM ${experiment_comparison}
