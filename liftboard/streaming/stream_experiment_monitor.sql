SELECT experiment_id, experiment_group,
    count(*) AS n_units,
    count(*) FILTER (had_click = 1) AS n_clickers,
    count(*) FILTER (had_click = 1 AND had_contact = 1) AS n_contacting_clickers,
    avg(had_click) AS ctr,
    avg(had_contact) FILTER (had_click = 1) AS contact_rate
FROM ${experiment_units}
GROUP BY ALL
