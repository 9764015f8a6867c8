WITH visits AS (SELECT DISTINCT tracked_user, event_date AS visited FROM ${realty_visits})
SELECT event_date,
    count(DISTINCT tracked_user) FILTER (visited = event_date) AS dau,
    count(DISTINCT tracked_user) FILTER (visited > event_date - 7) AS wau,
    count(DISTINCT tracked_user) AS mau,
    dau / nullif(mau, 0) AS stickiness
FROM (SELECT unnest(generate_series(min(visited), max(visited), INTERVAL 1 DAY))::DATE AS event_date FROM visits)
LEFT JOIN visits ON visited BETWEEN event_date - 29 AND event_date
GROUP BY event_date
