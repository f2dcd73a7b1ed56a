"""Query plans: the jobs a user runs, each a function of (spark, data_dir, ...)."""
