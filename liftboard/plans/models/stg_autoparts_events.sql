SELECT e.* EXCLUDE (section, load_batch),
    coalesce(nullif(account.experiment_group, ''), nullif(browser.experiment_group, ''), 'none') AS experiment_group,
    CASE
        WHEN account.experiment_group <> '' THEN account.experiment_id
        WHEN browser.experiment_group <> '' THEN browser.experiment_id
        ELSE ${no_id}
    END AS experiment_id
FROM raw_events e
LEFT JOIN experiment_assignments account ON account.user_id = nullif(e.user_id, ${no_id})
LEFT JOIN experiment_assignments browser ON browser.cookie_id = nullif(e.cookie_id, ${no_id})
WHERE section = 'autoparts'
