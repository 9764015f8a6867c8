SELECT experiment_id, analysis_id, assignment_id, experiment_group, assigned_at,
    count(DISTINCT experiment_group) OVER (PARTITION BY experiment_id, analysis_id) = 2 AS conflicting
FROM (SELECT *, ${analysis_id} AS analysis_id FROM experiment_assignments)
WHERE experiment_group IN ('control', 'treatment') AND analysis_id <> ${no_id}
QUALIFY 1 = row_number() OVER (
    PARTITION BY experiment_id, analysis_id ORDER BY assigned_at, assignment_id, experiment_group
)
