WITH coded AS (
    SELECT section, event_type, user_type, is_registered::VARCHAR AS is_registered, category, device_type, os, region
    FROM raw_events
)
SELECT column_name, value, count(*) AS n_rows, count(*) / (SELECT count(*) FROM raw_events) AS share
FROM coded UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (section, event_type, user_type, is_registered, category, device_type, os, region)
)
GROUP BY column_name, value
ORDER BY column_name, n_rows DESC, value NULLS FIRST
