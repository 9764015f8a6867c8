-- The upper tail at columns chi2 and dof, from the power series of the incomplete gamma function.
CASE
    WHEN chi2 = 0 THEN 1
    WHEN chi2 > 300 + 3 * dof THEN 0
    WHEN chi2 > 0 THEN greatest(0, 1 - list_sum([
        exp((dof / 2 + i) * ln(chi2 / 2) - chi2 / 2 - lgamma(dof / 2 + i + 1)) FOR i IN range(2000)
    ]))
END
