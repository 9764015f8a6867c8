WITH RECURSIVE browsers AS (
    SELECT DISTINCT cookie_id, user_id, fingerprint_id FROM raw_events WHERE cookie_id <> ${no_id}
), links AS (
    SELECT cookie_id, 'account ' || user_id AS link FROM browsers WHERE user_id <> ${no_id}
    UNION
    SELECT cookie_id, 'device ' || fingerprint_id FROM browsers WHERE fingerprint_id <> ${no_id}
    QUALIFY count(DISTINCT cookie_id) OVER (PARTITION BY fingerprint_id) <= 10
), reachable(cookie_id, other) AS (
    SELECT cookie_id, cookie_id FROM browsers
    UNION
    SELECT reachable.cookie_id, far.cookie_id
    FROM reachable JOIN links near ON near.cookie_id = other JOIN links far USING (link)
)
SELECT cookie_id, min(other) AS person_id, count(*) AS n_cookies FROM reachable GROUP BY ALL
