WITH segments AS (
    SELECT section, category, count(DISTINCT tracked_user) AS n_users, ${clicker_share} AS baseline_rate
    FROM ${baseline_events}
    WHERE tracked_user IS NOT NULL
    GROUP BY section, category
)
SELECT section, category, mde_percent, n_users, baseline_rate,
    ${sample_size_per_arm} AS n_per_arm,
    2 * n_per_arm AS n_total
FROM (SELECT *, mde_percent / 100 AS mde_relative FROM (SELECT *, unnest([1, 2, 5, 10]) AS mde_percent FROM segments))
