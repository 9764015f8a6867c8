WITH listings AS (
    SELECT category, listing_id,
        count(DISTINCT tracked_user) FILTER (event_type = 'contact_seller') AS n_contacting,
        count(DISTINCT tracked_user) FILTER (event_type = 'listing_click') AS n_clicking,
        count(DISTINCT tracked_user) FILTER (event_type = 'favorite_add') AS n_favoriting
    FROM ${realty_visits}
    WHERE event_type IN ('listing_click', 'favorite_add', 'contact_seller') AND listing_id <> ${no_id}
    GROUP BY ALL
)
SELECT category,
    (row_number() OVER (PARTITION BY category ORDER BY n_contacting DESC, n_clicking DESC, listing_id))::INT AS place,
    * EXCLUDE (category)
FROM listings
QUALIFY place <= 10
