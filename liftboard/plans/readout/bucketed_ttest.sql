WITH samples AS (
    SELECT experiment_id, experiment_group, ('0x' || md5(analysis_id)[1:8])::BIGINT % 100 AS bucket,
        avg(had_click) AS value
    FROM ${experiment_units}
    GROUP BY ALL
)
SELECT experiment_id, n_control::INT AS buckets_control, n_treatment::INT AS buckets_treatment,
    mean_control, mean_treatment, t, dof, p_value
FROM ${welch_test}
