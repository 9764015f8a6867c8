WITH tallies AS ${realty_tallies}, daily AS (
    SELECT event_date, count(DISTINCT tracked_user) AS users, count(n_page_views) AS page_views,
        count(n_listing_clicks) AS clicks, count(n_contacts) AS contacts
    FROM (
        SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
        FROM tallies
    ) LEFT JOIN tallies USING (event_date)
    GROUP BY ALL
), series AS (
    FROM daily UNPIVOT (observed FOR metric IN (users, page_views, clicks, contacts))
), compared AS (
    SELECT today.event_date, today.metric, today.observed,
        if(count(past.observed) = 4, median(past.observed), NULL) AS baseline
    FROM series today
    LEFT JOIN series past ON past.metric = today.metric AND today.event_date - past.event_date IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN observed < baseline / 2 THEN 'drop' WHEN observed > baseline * 1.5 THEN 'spike' ELSE 'none' END AS alert
FROM compared
