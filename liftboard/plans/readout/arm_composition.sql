WITH units AS ${unit_levels}
SELECT experiment_id, dimension, level, experiment_group,
    count(had_click) AS n_units,
    round_even(1000 * n_units / total, 0) / 1000 AS share
FROM (SELECT DISTINCT experiment_id, dimension, level FROM units)
JOIN (SELECT experiment_id, dimension, experiment_group, count(*) AS total FROM units GROUP BY ALL)
    USING (experiment_id, dimension)
LEFT JOIN units USING (experiment_id, dimension, level, experiment_group)
GROUP BY experiment_id, dimension, level, experiment_group, total
