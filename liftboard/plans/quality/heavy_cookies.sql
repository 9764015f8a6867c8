SELECT section, cookie_id, count(*) AS approx_rows,
    (sum(count(*)) OVER (PARTITION BY section))::BIGINT AS n_section_rows
FROM raw_events
WHERE section IN ('autoparts', 'realty')
GROUP BY section, cookie_id
QUALIFY approx_rows >= 0.002 * n_section_rows AND cookie_id <> ${no_id}
