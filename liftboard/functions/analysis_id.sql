-- The account, else the cookie.
CASE WHEN user_id <> ${no_id} THEN user_id ELSE cookie_id END
