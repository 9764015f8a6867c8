WITH visits AS (
    SELECT *,
        event_date - min(event_date) OVER (PARTITION BY tracked_user) AS day_no,
        max(event_date) OVER () - min(event_date) OVER (PARTITION BY tracked_user) AS age
    FROM ${realty_visits}
), users AS (
    SELECT age,
        min(user_type) FILTER (day_no = 0) AS user_type,
        min(device_type) FILTER (day_no = 0) AS device_type,
        bool_or(day_no = 0 AND event_type = 'listing_click') AS clicked_first_day,
        max((day_no = 7)::INT) AS back_d7,
        max((day_no = 30)::INT) AS back_d30
    FROM visits
    GROUP BY tracked_user, age
)
SELECT user_type, device_type, clicked_first_day,
    count(*) AS n_users,
    count(*) FILTER (age >= 7) AS eligible_d7,
    avg(back_d7) FILTER (age >= 7) AS retention_d7,
    count(*) FILTER (age >= 30) AS eligible_d30,
    avg(back_d30) FILTER (age >= 30) AS retention_d30
FROM users
GROUP BY ALL
