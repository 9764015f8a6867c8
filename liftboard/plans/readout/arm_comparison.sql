-- All three tests for each row of a table `registry`, over a table `units`; the including query defines both.
WITH counts AS (
    SELECT experiment_id, mde_relative,
        count(*) FILTER (experiment_group = 'control') AS n_control,
        count(*) FILTER (experiment_group = 'treatment') AS n_treatment,
        count(*) FILTER (experiment_group = 'control' AND had_click = 1) AS clickers_control,
        count(*) FILTER (experiment_group = 'treatment' AND had_click = 1) AS clickers_treatment,
        avg(had_click) FILTER (experiment_group = 'control') AS ctr_control,
        avg(had_click) FILTER (experiment_group = 'treatment') AS ctr_treatment,
        avg(had_contact) FILTER (experiment_group = 'control' AND had_click = 1) AS contact_rate_control,
        avg(had_contact) FILTER (experiment_group = 'treatment' AND had_click = 1) AS contact_rate_treatment,
        avg(had_contact) FILTER (had_click = 1) AS contact_rate
    FROM registry LEFT JOIN units USING (experiment_id)
    GROUP BY ALL
), statistics AS (
    SELECT *,
        pow(n_control - n_treatment, 2) / nullif(n_control + n_treatment, 0) AS chi2,
        1 AS dof,
        (ctr_treatment / nullif(ctr_control, 0) - 1) * 100 AS lift_pct,
        ${pooled_z} AS z,
        1.959963984540054 * sqrt(
            ctr_control * (1 - ctr_control) / n_control + ctr_treatment * (1 - ctr_treatment) / n_treatment
        ) AS margin,
        ctr_treatment - ctr_control - margin AS ci_low,
        ctr_treatment - ctr_control + margin AS ci_high,
        (contact_rate_treatment - contact_rate_control) / nullif(sqrt(
            contact_rate * (1 - contact_rate) * (1 / nullif(clickers_control, 0) + 1 / nullif(clickers_treatment, 0))
        ), 0) AS guardrail_z
    FROM counts
), tested AS (
    SELECT *,
        ${chi2_p_value} AS srm_p_value,
        ${normal_p_value} AS p_value,
        (SELECT ${normal_p_value} FROM (SELECT guardrail_z AS z)) AS guardrail_p_value
    FROM statistics
)
SELECT *, coalesce(guardrail_p_value < 0.05 AND guardrail_z < 0, false) AS violated FROM tested
