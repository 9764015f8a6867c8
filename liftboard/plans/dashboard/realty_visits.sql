-- The realty events that count for a user.
SELECT * FROM ${realty_events} WHERE tracked_user IS NOT NULL
