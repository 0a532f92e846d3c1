"""Batch analyses, one module per domain.

Each module has up to three layers:

* DataFrame transformations, which contain the business logic;
* ``run_*`` jobs, which take input and output paths and write reports;
* queries taking ``(spark, folder)``, which run an analysis with its default settings on a
  folder that stores each dataset under its name, as raw files or as ``<name>.parquet``.

Each companion ``*_sql`` module computes the same results in plain DuckDB SQL.
"""
