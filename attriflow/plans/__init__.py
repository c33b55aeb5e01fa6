"""End-to-end jobs. Each public job takes ``(spark, data_dir)``, reads the raw tables of
the attrition workload from ``data_dir`` and returns its result as a DataFrame."""
