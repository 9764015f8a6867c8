SELECT (row_number() OVER (ORDER BY analysis_id))::INT AS row_no, *, count(*) OVER () AS n_rows_total
FROM ${mart_ab_test}
QUALIFY row_no <= 5
