"""End-to-end jobs, each a function of (spark, data_dir, ...) over the Parquet
tables stored in ``data_dir``: stocks, retail, people, weather, movies,
text, weblogs, heroes and regression."""
