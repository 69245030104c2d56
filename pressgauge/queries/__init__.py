"""Entry points for every job and analysis, called as ``query(spark, data_dir)`` on a directory of raw Parquet tables.

The directory contains ``news_events``, ``late_events``, ``world_events``, ``training_events``, ``training_csv``
and the three lookup tables, each as ``<name>.parquet``. Queries that write tables accept an ``output``
directory, which defaults to a new one under ``spark.checkpoint.dir`` that lasts for the application's lifetime.

Each ``*_sql`` module provides DuckDB reference SQL for the corresponding query module, for use in tests.
"""
