WITH marked AS (
    SELECT *, approx_rows IS NULL AS ordinary,
        event_type = 'page_view' AS viewed, event_type = 'listing_click' AS clicked,
        event_type = 'contact_seller' AS contacted
    FROM raw_events LEFT JOIN ${heavy_cookies} USING (section, cookie_id)
    WHERE section IN ('autoparts', 'realty')
)
SELECT section, date_trunc('week', event_timestamp)::DATE AS week_start,
    count(*) AS n_events,
    avg((NOT ordinary)::INT) AS heavy_share,
    count_if(clicked) / nullif(count_if(viewed), 0) AS ctr,
    count_if(clicked AND ordinary) / nullif(count_if(viewed AND ordinary), 0) AS ctr_without_heavy,
    count_if(contacted) / nullif(count_if(clicked), 0) AS contact_rate,
    count_if(contacted AND ordinary) / nullif(count_if(clicked AND ordinary), 0) AS contact_rate_without_heavy
FROM marked
GROUP BY ALL
