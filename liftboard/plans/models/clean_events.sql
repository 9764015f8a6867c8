SELECT DISTINCT *
FROM (
    SELECT lower(trim(event_id, ' ')) AS event_id,
        event_timestamp,
        lower(trim(COLUMNS(['section', 'event_type', 'user_type']), ' ')),
        is_registered,
        lower(trim(COLUMNS(['user_id', 'cookie_id', 'fingerprint_id', 'session_id']), ' ')),
        nullif(nfc_normalize(trim(category, ' ')), '') AS category,
        lower(trim(listing_id, ' ')) AS listing_id,
        nullif(lower(trim(device_type, ' ')), '') AS device_type,
        nullif(nfc_normalize(trim(os, ' ')), '') AS os,
        nullif(nfc_normalize(trim(region, ' ')), '') AS region
    FROM raw_events
)
WHERE section IN ('autoparts', 'realty')
    AND user_type IN ('registered', 'cookie', 'anonymous')
    AND event_type IN (
        'page_view', 'listing_click', 'contact_seller', 'favorite_add', 'search', 'filter_apply', 'listing_publish'
    )
