WITH registry AS (SELECT 'layout' AS experiment_id, 0.05 AS mde_relative),
    units AS (SELECT 'layout' AS experiment_id, * FROM ${mart_ab_test})
SELECT n_control, n_treatment, srm_p_value, ctr_control, ctr_treatment, lift_pct, z, p_value, ci_low, ci_high,
    contact_rate_control, contact_rate_treatment, guardrail_p_value,
    CASE
        WHEN srm_p_value < 0.05 THEN 'invalid'
        WHEN p_value < 0.05 AND lift_pct >= 5 AND NOT violated THEN 'ship'
        ELSE 'hold'
    END AS decision
FROM ${arm_comparison}
