WITH days AS (
    SELECT *, unnest(generate_series(starts_at::DATE, ends_at::DATE, INTERVAL 1 DAY))::DATE AS as_of_date
    FROM ${unit_events}
), seen AS (
    SELECT *, if(event_date <= as_of_date, analysis_id, NULL) AS unit FROM days
)
SELECT experiment_id, as_of_date,
    count(DISTINCT unit) FILTER (experiment_group = 'control') AS n_control,
    count(DISTINCT unit) FILTER (experiment_group = 'treatment') AS n_treatment,
    count(DISTINCT unit) FILTER (experiment_group = 'control' AND event_type = 'listing_click') AS clickers_control,
    count(DISTINCT unit) FILTER (experiment_group = 'treatment' AND event_type = 'listing_click') AS clickers_treatment,
    ${pooled_z} AS z
FROM seen
GROUP BY experiment_id, as_of_date
