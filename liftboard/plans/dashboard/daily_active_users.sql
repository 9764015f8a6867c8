SELECT event_date, dimension, level, count(DISTINCT tracked_user) AS dau
FROM (SELECT *, 'all' AS "all" FROM ${realty_visits})
UNPIVOT INCLUDE NULLS (level FOR dimension IN ("all", category, region, device_type, user_type))
GROUP BY ALL
