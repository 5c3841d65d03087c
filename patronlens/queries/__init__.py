"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The directory holds one Parquet dataset per table (``customer_snapshot.parquet``, ``order_log.parquet`` and
so on). Queries that publish files write to the session's scratch directory; call the job in
``patronlens.plans`` to choose the location. Each ``*_sql`` module is a readable reference implementation of
the matching query module in plain DuckDB SQL, which the tests compare the Spark results against.
"""
