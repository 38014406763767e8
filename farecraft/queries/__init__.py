"""Predefined queries that run on a data directory with the default settings.

Each takes ``(spark, data_dir)`` and returns a DataFrame; ``inputs`` lists the input tables.
Queries that write tables or exports also take an ``output`` directory and log its path. It
defaults to a new directory under ``spark.checkpoint.dir``. To use custom settings, call the jobs
in ``plans`` and ``streaming`` directly.

Each ``*_sql`` module holds DuckDB reference queries that tests compare with the matching module.
"""
