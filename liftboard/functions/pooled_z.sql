-- The two-proportion statistic of columns clickers_<arm> out of n_<arm>.
(clickers_treatment / nullif(n_treatment, 0) - clickers_control / nullif(n_control, 0)) / nullif(sqrt(
    (clickers_control + clickers_treatment) / nullif(n_control + n_treatment, 0)
    * (1 - (clickers_control + clickers_treatment) / nullif(n_control + n_treatment, 0))
    * (1 / nullif(n_control, 0) + 1 / nullif(n_treatment, 0))
), 0)
