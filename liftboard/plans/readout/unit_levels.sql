-- Each unit once per dimension in which it has a value.
SELECT experiment_id, experiment_group, had_click, dimension, level
FROM (SELECT * REPLACE (is_registered::VARCHAR AS is_registered) FROM ${experiment_units})
UNPIVOT (level FOR dimension IN (device_type, region, is_registered, user_type))
