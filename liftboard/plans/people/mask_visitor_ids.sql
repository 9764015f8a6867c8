SELECT visitor_no, user_type,
    (user_type = 'registered')::INT AS is_registered,
    user_type IN ('registered', 'cookie') AS is_trackable,
    if(user_type = 'registered' AND user_id IS NOT NULL, user_id, ${no_id}) AS user_id,
    if(is_trackable AND cookie_id IS NOT NULL, cookie_id, ${no_id}) AS cookie_id,
    if(is_trackable AND fingerprint_id IS NOT NULL, fingerprint_id, ${no_id}) AS fingerprint_id
FROM visitors
