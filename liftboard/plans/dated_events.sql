-- The events with their date, the id they are analysed by, and the user they count for, if any.
SELECT *,
    event_timestamp::DATE AS event_date,
    ${analysis_id} AS analysis_id,
    CASE WHEN user_type IN ('registered', 'cookie') THEN nullif(analysis_id, ${no_id}) END AS tracked_user
FROM raw_events
