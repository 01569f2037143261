"""Predefined queries over a directory of tables, each taking ``(spark, data_dir)``.

Queries that write data use a new scratch directory. Where a query has an exact result, an
accompanying ``*_SQL`` constant provides a reference implementation in plain DuckDB SQL, which is
not designed to scale. The tests compare the two results.
"""
