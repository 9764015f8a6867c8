SELECT DISTINCT section, session_id, listing_id,
    click.event_id AS click_event_id, click.event_timestamp AS clicked_at,
    contact.event_id AS contact_event_id, contact.event_timestamp AS contacted_at
FROM raw_events click JOIN raw_events contact USING (section, session_id, listing_id)
WHERE click.event_type = 'listing_click' AND contact.event_type = 'contact_seller'
    AND session_id <> ${no_id} AND listing_id <> ${no_id}
    AND abs(epoch_us(click.event_timestamp) - epoch_us(contact.event_timestamp)) <= 300000000
