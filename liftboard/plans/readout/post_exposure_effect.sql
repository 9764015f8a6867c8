SELECT experiment_id, experiment_group,
    count(DISTINCT analysis_id) AS n_units,
    count(DISTINCT analysis_id) FILTER (exposed) AS n_exposed,
    count(DISTINCT analysis_id) FILTER (exposed AND event_type = 'listing_click') AS n_exposed_clickers,
    n_exposed_clickers / nullif(n_exposed, 0) AS exposed_ctr,
    count(*) FILTER (NOT exposed) AS n_early_events
FROM (
    SELECT *, event_timestamp >= min(assigned_at) OVER (PARTITION BY experiment_id, analysis_id) AS exposed
    FROM ${unit_events}
)
GROUP BY experiment_id, experiment_group
