SELECT event_id, event_timestamp, ${analysis_id} AS analysis_id, experiment_group,
    ${during_layout_test} AS in_window,
    in_window AND experiment_group = 'treatment' AS exposed
FROM ${stg_autoparts_events}
