SELECT experiment_id, dimension, level, experiment_group,
    count(*) AS n,
    round_even(10000 * sum(had_click) / count(*), 0) / 10000 AS ctr
FROM ${unit_levels}
WHERE dimension IN ('is_registered', 'device_type')
GROUP BY ALL
