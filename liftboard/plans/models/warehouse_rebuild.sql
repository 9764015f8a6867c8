SELECT 'raw_events' AS table_name, 'raw' AS layer, count(*) AS n_rows,
    count(*) FILTER (event_type = 'page_view') AS n_page_views
FROM raw_events
UNION ALL
SELECT 'experiment_assignments', 'raw', count(*), NULL FROM experiment_assignments
UNION ALL
SELECT 'stg_autoparts_events', 'staging', count(*), count(*) FILTER (event_type = 'page_view')
FROM ${stg_autoparts_events}
UNION ALL
SELECT 'stg_realty_events', 'staging', count(*), count(*) FILTER (event_type = 'page_view')
FROM ${stg_realty_events}
UNION ALL
SELECT 'mart_ab_test', 'mart', count(*), coalesce(sum(n_page_views), 0)::BIGINT FROM ${mart_ab_test}
UNION ALL
SELECT 'mart_realty_dashboard', 'mart', count(*), coalesce(sum(n_page_views), 0)::BIGINT
FROM ${mart_realty_dashboard}
UNION ALL
SELECT 'mart_realty_retention', 'mart', count(*), NULL FROM ${mart_realty_retention}
