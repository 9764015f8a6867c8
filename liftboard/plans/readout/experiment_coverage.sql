WITH traffic AS (
    SELECT x.experiment_id, count(*) AS n_events,
           count(*) FILTER (WHERE e.user_id = ${no_id} AND e.cookie_id = ${no_id}) AS n_anonymous
    FROM experiments x JOIN raw_events e USING (section)
    WHERE e.event_timestamp BETWEEN x.starts_at AND x.ends_at
    GROUP BY x.experiment_id
), enrolled AS (
    SELECT experiment_id, count(*) AS n FROM ${unit_events} GROUP BY experiment_id
)
SELECT experiment_id, n_events, n_anonymous, coalesce(n, 0) AS n_enrolled,
       n_events - n_anonymous - n_enrolled AS n_unassigned, n_enrolled / n_events AS enrolled_share
FROM traffic LEFT JOIN enrolled USING (experiment_id)
