-- From columns baseline_rate and mde_relative, at 5% significance and 90% power.
ceil(
    2 * pow(1.959963984540054 + 1.2815515655446004, 2) * baseline_rate * (1 - baseline_rate)
    / nullif(pow(baseline_rate * mde_relative, 2), 0)
)::BIGINT
