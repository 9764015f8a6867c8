-- The two-sided tail at columns t and dof: the density integrated by the midpoint rule over the angle
-- atan(t / sqrt(dof)).
1 - 2 * exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(pi()) * atan(abs(t) / sqrt(dof))
    * list_avg([pow(cos((i + 0.5) / 100000 * atan(abs(t) / sqrt(dof))), dof - 1) FOR i IN range(100000)])
