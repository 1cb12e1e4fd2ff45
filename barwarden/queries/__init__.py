"""Predefined jobs and reports over a directory of input tables. Each function takes ``(spark, data_dir)``.

Jobs that write use a new warehouse under ``spark.checkpoint.dir`` and never modify their input. Each module has a
companion module of DuckDB SQL reference queries, which the tests use to verify its results.
"""
