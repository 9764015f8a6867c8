-- The four weeks before the layout test.
SELECT * FROM ${dated_events} WHERE event_date BETWEEN DATE '2026-03-02' AND DATE '2026-03-29'
