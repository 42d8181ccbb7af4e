"""Revenue arithmetic.

A line's revenue is ``quantity * price`` as an unrounded double; it is
missing when either factor is missing or the price is NaN.

Sums of revenue are exact: every line is rounded to 6 decimal places and
added as ``decimal(38,6)``.  A double sum depends on the order in which
partitions are combined, so the same data on a different cluster layout
could give a different last digit and break ties in rankings; the exact
sum cannot.  The rounding moves a line by at most 5e-7.

Lines of ``EXACT_LIMIT`` and more, infinite ones included, do not fit such sums.
They are kept apart and added as doubles, so one absurd price changes its total
but stops no report.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from orderlake.functions._cols import as_col

EXACT = "decimal(38,6)"
EXACT_LIMIT = 1e20


def line_revenue(quantity="quantity", price="price") -> Column:
    q, p = as_col(quantity), as_col(price)
    return F.when(~F.isnan(p), q * p)


def revenue_key(quantity="quantity", price="price") -> Column:
    """Line revenue rounded to 6 decimals as an exact decimal; null from ``EXACT_LIMIT`` on."""
    return exact_part(line_revenue(quantity, price))


def exact_part(revenue: Column | str) -> Column:
    revenue = as_col(revenue)
    return F.when(F.abs(revenue) < EXACT_LIMIT, revenue).cast(EXACT)


def far_part(revenue: Column | str) -> Column:
    """Line revenue that exact sums leave out; null for any other line."""
    revenue = as_col(revenue)
    return F.when(F.abs(revenue) >= EXACT_LIMIT, revenue)

