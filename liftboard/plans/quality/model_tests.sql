WITH tested AS (
    SELECT 'raw_events' AS table_name, 'event_id' AS column_name, list(event_id) AS items FROM raw_events
    UNION ALL SELECT 'raw_events', 'category', list(category) FROM raw_events
    UNION ALL SELECT 'raw_events', 'device_type', list(device_type) FROM raw_events
    UNION ALL SELECT 'raw_events', 'os', list(os) FROM raw_events
    UNION ALL SELECT 'raw_events', 'region', list(region) FROM raw_events
    UNION ALL SELECT 'experiment_assignments', 'assignment_id', list(assignment_id) FROM experiment_assignments
    UNION ALL SELECT 'stg_autoparts_events', 'event_id', list(event_id) FROM ${stg_autoparts_events}
    UNION ALL SELECT 'stg_realty_events', 'event_id', list(event_id) FROM ${stg_realty_events}
    UNION ALL SELECT 'mart_ab_test', 'analysis_id', list(analysis_id) FROM ${mart_ab_test}
), value_counts AS (
    SELECT table_name, column_name, item, count(*) AS n
    FROM (SELECT table_name, column_name, unnest(items) AS item FROM tested)
    GROUP BY ALL
), results AS (
    SELECT table_name, column_name, 'unique' AS test_name, count(item) FILTER (n > 1) AS n_failures
    FROM tested LEFT JOIN value_counts USING (table_name, column_name)
    WHERE ends_with(column_name, '_id')
    GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'not_null', coalesce(max(n) FILTER (item IS NULL), 0)
    FROM tested LEFT JOIN value_counts USING (table_name, column_name)
    GROUP BY ALL
)
SELECT *, n_failures = 0 AS passed FROM results
