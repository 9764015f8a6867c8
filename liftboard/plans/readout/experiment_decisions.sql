SELECT experiment_id, n_control + n_treatment AS n_units, lift_pct, reason, decision FROM ${experiment_report}
