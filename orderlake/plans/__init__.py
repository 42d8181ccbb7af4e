"""Query plans: each module builds DataFrames for one family of jobs.

Functions named ``*_job`` take ``(spark, tables_dir)``, read the landed
tables they need from ``tables_dir`` and return the result DataFrame; the
other functions take and return DataFrames so they can be composed.
"""
