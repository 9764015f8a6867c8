WITH people AS (
    SELECT experiment_id, coalesce(person_id, cookie_id) AS person,
        count(DISTINCT cookie_id) AS cookies, count(DISTINCT experiment_group) AS arms
    FROM experiment_assignments LEFT JOIN ${identity_graph} USING (cookie_id)
    WHERE experiment_group IN ('control', 'treatment') AND cookie_id <> ${no_id}
    GROUP BY ALL
)
SELECT experiment_id,
    sum(cookies)::BIGINT AS n_cookies,
    count(*) AS n_people,
    count(*) FILTER (cookies > 1) AS n_multi_cookie_people,
    count(*) FILTER (arms = 2) AS n_cross_arm_people,
    n_cross_arm_people / n_people AS cross_arm_share
FROM people
GROUP BY experiment_id
