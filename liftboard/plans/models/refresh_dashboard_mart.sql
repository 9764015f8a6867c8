SELECT *
FROM ${mart_realty_dashboard}
JOIN (SELECT event_date, max(load_batch) AS refreshed_batch FROM ${realty_events} GROUP BY ALL) USING (event_date)
