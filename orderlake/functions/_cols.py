from pyspark.sql import Column, functions as F


def as_col(col) -> Column:
    return F.col(col) if isinstance(col, str) else col
