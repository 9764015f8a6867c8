SELECT experiment_id, clickers_control, clickers_treatment, contact_rate_control, contact_rate_treatment,
    guardrail_z AS z, guardrail_p_value AS p_value, violated
FROM ${experiment_comparison}
