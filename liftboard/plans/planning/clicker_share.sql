-- An aggregate: the share of users with a click.
count(DISTINCT tracked_user) FILTER (event_type = 'listing_click') / nullif(count(DISTINCT tracked_user), 0)
