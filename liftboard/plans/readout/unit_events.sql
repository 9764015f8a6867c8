-- The enrolled events within their experiment's window, with the arm of their unit.
SELECT *, min(arm) OVER (PARTITION BY experiment_id, analysis_id) AS experiment_group
FROM ${enrolled_events}
WHERE event_timestamp BETWEEN starts_at AND ends_at
