WITH cells AS (
    SELECT experiment_id, dimension, n_units AS observed,
        sum(n_units) OVER (PARTITION BY experiment_id, dimension, level)
            * sum(n_units) OVER (PARTITION BY experiment_id, dimension, experiment_group)
            / sum(n_units) OVER whole AS expected,
        (count(DISTINCT experiment_group) OVER whole - 1) * (count(DISTINCT level) OVER whole - 1) AS dof
    FROM ${arm_composition}
    WINDOW whole AS (PARTITION BY experiment_id, dimension)
), tested AS (
    SELECT experiment_id, dimension, sum(observed)::BIGINT AS n_units, dof::INT AS dof,
        sum(pow(greatest(abs(observed - expected) - if(dof = 1, 0.5, 0), 0), 2) / expected) AS chi2
    FROM cells
    GROUP BY experiment_id, dimension, dof
)
SELECT *, p_value > 0.05 AS balanced FROM (SELECT *, ${chi2_p_value} AS p_value FROM tested)
