-- Each event once per experiment of its section that has assigned its account or cookie, at any time.
WITH matches AS (
    SELECT e.*, x.experiment_id, starts_at, ends_at, a.experiment_group, a.assigned_at, a.by_account
    FROM (SELECT *, row_number() OVER () AS row_no FROM ${dated_events}) e
    JOIN experiments x USING (section)
    JOIN LATERAL (VALUES (true, e.user_id), (false, e.cookie_id)) ids(by_account, id) ON id <> ${no_id}
    JOIN (
        SELECT *, true AS by_account, user_id AS id FROM experiment_assignments
        UNION ALL
        SELECT *, false, cookie_id FROM experiment_assignments
    ) a ON a.experiment_id = x.experiment_id AND a.by_account = ids.by_account AND a.id = ids.id
    WHERE a.experiment_group IN ('control', 'treatment')
    QUALIFY a.by_account = bool_or(a.by_account) OVER (PARTITION BY row_no, x.experiment_id)
)
SELECT * EXCLUDE (experiment_group, assigned_at), min(experiment_group) AS arm, min(assigned_at) AS assigned_at
FROM matches
GROUP BY ALL
