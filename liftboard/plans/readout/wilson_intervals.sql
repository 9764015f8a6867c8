WITH units AS ${experiment_units}, counts AS (
    SELECT experiment_id, experiment_group, 'ctr' AS metric, count(*) AS n, sum(had_click)::BIGINT AS k
    FROM units GROUP BY ALL
    UNION ALL
    SELECT experiment_id, experiment_group, 'contact_rate', sum(had_click)::BIGINT, sum(had_click * had_contact)::BIGINT
    FROM units GROUP BY ALL
), scores AS (
    SELECT *, k / nullif(n, 0) AS rate, pow(1.959963984540054, 2) / nullif(n, 0) AS w,
        sqrt(w * rate * (1 - rate) + w * w / 4) AS margin
    FROM counts
)
SELECT * EXCLUDE (w, margin),
    (rate + w / 2 - margin) / (1 + w) AS ci_low,
    (rate + w / 2 + margin) / (1 + w) AS ci_high,
    rate - ci_low AS error_below,
    ci_high - rate AS error_above
FROM scores
