"""Batch jobs that read stored tables, apply operators and, where documented, publish the result.

A job takes a SparkSession and ``data_dir``, the directory of input tables, and returns its
result. Jobs that publish also take ``output``; if it is omitted they write to scratch space.
A ``<job>.sql`` file next to a job contains the equivalent query in plain DuckDB SQL.
"""
