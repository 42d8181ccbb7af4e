"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame,
and a ``*_job(spark, tables_dir)`` that applies it to whole tables.
"""
