SELECT * FROM ${figures_by_month}
