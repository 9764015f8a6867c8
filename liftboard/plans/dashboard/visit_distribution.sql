SELECT dimension, level, count(*) AS n_page_views, count(*) / total AS share
FROM (
    SELECT *, isodow(event_date)::VARCHAR AS day_of_week, count(*) OVER () AS total
    FROM ${realty_events}
    WHERE event_type = 'page_view'
) UNPIVOT INCLUDE NULLS (level FOR dimension IN (category, region, device_type, user_type, day_of_week))
GROUP BY dimension, level, total
