-- Tests and decision over the tables `registry` and `units`, which the including query defines.
SELECT experiment_id, n_control, n_treatment, srm_p_value, ctr_control, ctr_treatment, lift_pct, z, p_value,
    ci_low, ci_high, contact_rate_control, contact_rate_treatment, guardrail_p_value,
    CASE
        WHEN n_control + n_treatment = 0 THEN 'no_units'
        WHEN srm_p_value < 0.05 THEN 'split_mismatch'
        WHEN violated THEN 'guardrail'
        WHEN p_value IS NULL OR p_value >= 0.05 THEN 'not_significant'
        WHEN ctr_treatment < ctr_control THEN 'negative'
        WHEN lift_pct IS NULL OR lift_pct < 100 * mde_relative THEN 'below_mde'
        ELSE 'win'
    END AS reason,
    CASE reason WHEN 'split_mismatch' THEN 'invalid' WHEN 'win' THEN 'ship' ELSE 'hold' END AS decision
FROM ${arm_comparison}
