WITH active AS (
    SELECT DISTINCT experiment_id, analysis_id AS unit, true AS seen
    FROM ${dated_events} JOIN experiments USING (section)
    WHERE event_timestamp BETWEEN starts_at AND ends_at
), logged AS (
    SELECT *,
        count(*) OVER same_unit > 1 AS repeated,
        bool_or(experiment_group = 'control') OVER same_unit
            AND bool_or(experiment_group = 'treatment') OVER same_unit AS conflicting
    FROM (SELECT *, nullif(${analysis_id}, ${no_id}) AS unit FROM experiment_assignments)
    WINDOW same_unit AS (PARTITION BY experiment_id, unit)
)
SELECT experiment_id,
    count(*) AS n_rows,
    count(*) FILTER (experiment_group NOT IN ('control', 'treatment')) AS n_bad_group,
    count(DISTINCT unit) AS n_units,
    count(DISTINCT unit) FILTER (repeated) AS n_repeated_units,
    count(DISTINCT unit) FILTER (conflicting) AS n_conflicting_units,
    count(starts_at) > 0 AS in_registry,
    if(in_registry, count(*) FILTER (assigned_at < starts_at OR assigned_at > ends_at), NULL) AS n_outside_window,
    if(in_registry, count(DISTINCT unit) FILTER (seen IS NULL), NULL) AS n_inactive_units
FROM logged LEFT JOIN experiments USING (experiment_id) LEFT JOIN active USING (experiment_id, unit)
GROUP BY experiment_id
