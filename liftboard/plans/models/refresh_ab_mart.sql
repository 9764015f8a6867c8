WITH enrolled_events AS (
    SELECT DISTINCT user_id, cookie_id, event_timestamp
    FROM ${stg_autoparts_events}
    WHERE experiment_group IN ('control', 'treatment') AND ${during_layout_test}
), last_loads AS (
    SELECT analysis_id, max(load_batch) AS last_batch
    FROM ${dated_events} JOIN enrolled_events USING (user_id, cookie_id, event_timestamp)
    WHERE section = 'autoparts'
    GROUP BY ALL
)
SELECT * FROM ${mart_ab_test} JOIN last_loads USING (analysis_id)
