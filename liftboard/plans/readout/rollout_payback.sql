WITH contacts AS (
    SELECT experiment_id, analysis_id, experiment_group = 'treatment' AS treated, count(approx_rows) > 0 AS heavy,
           count(DISTINCT event_id) FILTER (event_type = 'contact_seller') AS contacts,
           min(event_timestamp) AS first_at, max(event_timestamp) AS last_at
    FROM ${unit_events} LEFT JOIN ${heavy_cookies} USING (section, cookie_id)
    GROUP BY ALL
), effects AS (
    SELECT experiment_id, floor(epoch(max(last_at) - min(first_at))) / 86400 AS days_observed,
           10 / nullif(days_observed, 0) AS daily_value, count(*) * daily_value AS worth,
           avg(contacts) FILTER (treated) - avg(contacts) FILTER (NOT treated) AS contact_effect,
           1.959963984540054 * sqrt(
               var_samp(contacts) FILTER (treated) / count_if(treated)
               + var_samp(contacts) FILTER (NOT treated) / count_if(NOT treated)
           ) AS margin,
           (avg(contacts) FILTER (treated AND NOT heavy) - avg(contacts) FILTER (NOT treated AND NOT heavy))
               * count_if(NOT heavy) * daily_value AS revenue_without_heavy
    FROM contacts GROUP BY experiment_id
)
SELECT experiment_id, days_observed, contact_effect, contact_effect * worth AS extra_revenue_per_day,
       (contact_effect - margin) * worth AS revenue_low, (contact_effect + margin) * worth AS revenue_high,
       revenue_without_heavy, mismatch AS split_mismatch,
       CASE WHEN extra_revenue_per_day > 0 AND NOT mismatch THEN 600000 / extra_revenue_per_day END AS payback_days,
       CASE WHEN revenue_low > 0 AND NOT mismatch THEN 600000 / revenue_low END AS slowest_payback_days,
       coalesce(payback_days <= 90, false) AS pays_back
FROM effects JOIN ${srm_test} USING (experiment_id)
