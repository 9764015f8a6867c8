WITH verdicts AS (
    SELECT load_batch,
        e.section IN ('autoparts', 'realty') AS section,
        e.event_type IN ('page_view', 'listing_click', 'contact_seller') OR (
            e.section = 'realty' AND e.event_type IN ('favorite_add', 'search', 'filter_apply', 'listing_publish')
        ) AS event_type,
        e.user_type IN ('registered', 'cookie', 'anonymous') AS user_type,
        (e.user_type = 'registered' AND is_registered = 1 AND user_id <> ${no_id})
            OR (e.user_type <> 'registered' AND is_registered = 0 AND user_id = ${no_id}) AS account,
        (cookie_id = ${no_id}) = (e.user_type = 'anonymous') AS cookie,
        (listing_id = ${no_id}) = (e.event_type IN ('page_view', 'search', 'filter_apply')) AS listing
    FROM raw_events e
)
SELECT load_batch, rule_name,
    count(*) AS n_rows,
    count(*) FILTER (NOT holds) AS n_violations,
    n_violations / n_rows AS violation_share
FROM verdicts UNPIVOT (holds FOR rule_name IN (section, event_type, user_type, account, cookie, listing))
GROUP BY load_batch, rule_name
