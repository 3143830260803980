"""Table-level jobs taking (spark, data_dir): reports, feature sets, model jobs, tuning and studies."""
