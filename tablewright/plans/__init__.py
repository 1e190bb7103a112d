"""Jobs and queries, one function of (spark, data_dir) per query."""
