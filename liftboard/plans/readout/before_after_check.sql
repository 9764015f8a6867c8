WITH units AS (
    SELECT experiment_id, analysis_id,
        if(event_timestamp < starts_at, 'before', if(event_timestamp > ends_at, 'after', 'during')) AS period,
        min(arm) AS experiment_group,
        bool_or(event_type = 'listing_click') AS clicked
    FROM ${enrolled_events}
    GROUP BY ALL
), counts AS (
    SELECT experiment_id, period,
        count(*) FILTER (experiment_group = 'control') AS n_control,
        count(*) FILTER (experiment_group = 'treatment') AS n_treatment,
        count(*) FILTER (experiment_group = 'control' AND clicked) AS clickers_control,
        count(*) FILTER (experiment_group = 'treatment' AND clicked) AS clickers_treatment,
        clickers_control / nullif(n_control, 0) AS ctr_control,
        clickers_treatment / nullif(n_treatment, 0) AS ctr_treatment,
        ${pooled_z} AS z
    FROM units
    GROUP BY experiment_id, period
)
SELECT * EXCLUDE (clickers_control, clickers_treatment), ${normal_p_value} AS p_value FROM counts
