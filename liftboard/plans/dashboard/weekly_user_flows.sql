WITH active AS (
    SELECT DISTINCT tracked_user, date_trunc('week', event_date)::DATE AS monday FROM ${realty_visits}
), states AS (
    SELECT week_start,
        week_start IN mondays AS here,
        (week_start - 7) IN mondays AS here_before,
        week_start = list_min(mondays) AS is_new
    FROM (SELECT unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAYS))::DATE AS week_start FROM active),
        (SELECT list(monday) AS mondays FROM active GROUP BY tracked_user)
)
SELECT week_start,
    count(*) FILTER (here) AS n_active,
    count(*) FILTER (is_new) AS n_new,
    count(*) FILTER (here AND here_before) AS n_retained,
    count(*) FILTER (here AND NOT here_before AND NOT is_new) AS n_returned,
    count(*) FILTER (here_before AND NOT here) AS n_churned
FROM states
GROUP BY week_start
