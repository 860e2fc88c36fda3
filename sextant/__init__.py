"""sextant: DataFrame analytics jobs on Spark.

Market quotes (yearly statistics, liquidity screens, pairwise correlation),
retail revenue, movie ratings (popularity, item similarity, ALS), text and
web-log analysis, graph search, regression and train/test splits, and
streaming counts.  Every job is a lazy Spark SQL / DataFrame plan; the
sub-packages are:

- ``sources``   readers and writers (Parquet tables, delimited text, Avro,
                catalog tables)
- ``functions`` column-expression helpers (exact rounding, parsing, tags)
- ``operators`` reusable DataFrame operators (filters, pairing, top-k,
                splits, similarity, correlation, graph search, models)
- ``plans``     the end-to-end jobs, each a function of (spark, data_dir)
- ``streaming`` Structured Streaming jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
