WITH arms AS (
    SELECT experiment_id, ${analysis_id} AS unit, min(experiment_group)[1] AS arm
    FROM experiment_assignments
    WHERE experiment_group IN ('control', 'treatment') AND unit <> ${no_id}
    GROUP BY ALL
), cells AS (
    SELECT a.experiment_id AS experiment_a, b.experiment_id AS experiment_b,
        count(*) FILTER (a.arm || b.arm = 'cc') AS n_cc,
        count(*) FILTER (a.arm || b.arm = 'ct') AS n_ct,
        count(*) FILTER (a.arm || b.arm = 'tc') AS n_tc,
        count(*) FILTER (a.arm || b.arm = 'tt') AS n_tt,
        count(*) AS n
    FROM arms a JOIN arms b ON a.unit = b.unit AND a.experiment_id < b.experiment_id
    GROUP BY ALL
), tested AS (
    SELECT * EXCLUDE (n), 1 AS dof,
        coalesce(
            n * pow(greatest(abs(n_cc * n_tt - n_ct * n_tc) - n / 2, 0), 2)
            / nullif((n_cc + n_ct)::DOUBLE * (n_tc + n_tt) * (n_cc + n_tc) * (n_ct + n_tt), 0), 0
        ) AS chi2
    FROM cells
)
SELECT * EXCLUDE (dof), ${chi2_p_value} AS p_value FROM tested
