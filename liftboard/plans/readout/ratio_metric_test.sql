WITH units AS (
    SELECT *, sum(n_clicks) OVER arm / nullif(sum(n_page_views) OVER arm, 0) AS ratio
    FROM ${experiment_units}
    WINDOW arm AS (PARTITION BY experiment_id, experiment_group)
), arms AS (
    SELECT experiment_id, experiment_group, ratio,
        count(*) / nullif(count(*) - 1, 0) * sum(pow(round(n_clicks - ratio * n_page_views, 11), 2))
            / pow(sum(n_page_views), 2) AS variance
    FROM units
    GROUP BY experiment_id, experiment_group, ratio
), compared AS (
    SELECT experiment_id,
        max(ratio) FILTER (experiment_group = 'control') AS ratio_control,
        max(ratio) FILTER (experiment_group = 'treatment') AS ratio_treatment,
        if(count(variance) = 2, sqrt(sum(variance)), NULL) AS std_error,
        (ratio_treatment - ratio_control) / nullif(std_error, 0) AS z
    FROM arms
    GROUP BY experiment_id
)
SELECT *, ${normal_p_value} AS p_value FROM compared
