"""Predefined queries over a folder of Parquet tables, each a function of ``(spark, sf_dir)``.

Queries that can be expressed in SQL have a DuckDB reference statement, and the tests compare the two results.
"""
