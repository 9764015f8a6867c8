WITH registry AS (FROM experiments), accounts AS (
    SELECT experiment_id, user_id, min(experiment_group) AS experiment_group
    FROM experiment_assignments
    WHERE user_id <> ${no_id} AND experiment_group IN ('control', 'treatment')
    GROUP BY ALL
), units AS (
    SELECT experiment_id, user_id, experiment_group,
        max((event_type = 'listing_click')::INT) AS had_click, max((event_type = 'contact_seller')::INT) AS had_contact
    FROM raw_events JOIN experiments USING (section) JOIN accounts USING (experiment_id, user_id)
    WHERE event_timestamp BETWEEN starts_at AND ends_at
    GROUP BY ALL
)
SELECT * FROM ${scorecard}
