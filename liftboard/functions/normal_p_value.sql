-- The two-sided tail at column z.
SELECT ${chi2_p_value} FROM (SELECT z * z AS chi2, 1 AS dof)
