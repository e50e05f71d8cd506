"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A query runs one analysis, job or model on the directory's tables with default parameters.
Jobs write to a scratch directory, and the query returns their stored output.

Queries with an exactly specified result have a matching ``..._SQL`` constant: a reference
implementation in plain DuckDB SQL that is not designed to scale. The tests compare the two.
"""
