SELECT * FROM ${mart_realty_dashboard}
