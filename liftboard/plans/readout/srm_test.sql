SELECT experiment_id, n_control, n_treatment, chi2, srm_p_value AS p_value,
    coalesce(srm_p_value < 0.05, false) AS mismatch
FROM ${experiment_comparison}
