WITH registry AS (FROM experiments), units AS ${experiment_units}
SELECT * FROM ${arm_comparison}
