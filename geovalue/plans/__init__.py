"""Spark jobs, grouped by domain.

Each package contains DataFrame transformations and a `queries` module that runs them on a data
directory as `query(spark, data_dir)`. The accompanying `.sql` files define the equivalent queries
in plain DuckDB SQL; see `statements`.
"""
