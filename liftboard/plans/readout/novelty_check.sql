WITH units AS (
    SELECT experiment_id, analysis_id, experiment_group,
        least(
            floor(epoch(event_timestamp - starts_at) / 604800) + 1,
            greatest(ceil(epoch(ends_at - starts_at) / 604800), 1)
        )::INT AS week_no,
        max((event_type = 'listing_click')::INT) AS had_click
    FROM ${unit_events}
    GROUP BY ALL
), weeks AS (
    SELECT experiment_id, week_no,
        count(*) FILTER (experiment_group = 'control') AS n_control,
        count(*) FILTER (experiment_group = 'treatment') AS n_treatment,
        avg(had_click) FILTER (experiment_group = 'control') AS ctr_control,
        avg(had_click) FILTER (experiment_group = 'treatment') AS ctr_treatment,
        (ctr_treatment / nullif(ctr_control, 0) - 1) * 100 AS lift_pct
    FROM units
    GROUP BY experiment_id, week_no
)
SELECT weeks.*, weeks.lift_pct - opening.lift_pct AS lift_change
FROM weeks LEFT JOIN weeks opening ON opening.experiment_id = weeks.experiment_id AND opening.week_no = 1
