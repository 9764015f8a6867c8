SELECT event_id, event_timestamp, section, * EXCLUDE (event_id, event_timestamp, section)
FROM (
    SELECT 'autoparts' AS section, * FROM ${stg_autoparts_events}
    UNION ALL BY NAME
    SELECT 'realty' AS section, * FROM ${stg_realty_events}
)
