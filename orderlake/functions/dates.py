"""Order-day parsing.

Landed order dates are text in two accepted spellings, month first
(``M/d/yyyy``, one or two digit month and day) or ISO (``yyyy-MM-dd``),
possibly padded with white space.  Anything else, including impossible
calendar days such as ``2/30/2023``, is not a day.  Parsing never raises:
invalid text yields null so one bad row cannot fail a whole job; the
quality jobs list such rows instead.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from orderlake.functions._cols import as_col

# Accepted shapes of the order date text after trimming.
MONTH_FIRST_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_space(col) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(as_col(col), r"^\s+|\s+$", "")


def order_day(col) -> Column:
    """The calendar day named by order date text, as a DATE; null if none."""
    text = strip_space(col)
    return (
        F.when(text.rlike(MONTH_FIRST_SHAPE), F.try_to_date(text, "M/d/yyyy"))
        .when(text.rlike(ISO_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))
    )


def order_day_timestamp(col) -> Column:
    """Midnight of the order day as a zone-less timestamp; null if no day."""
    return order_day(col).cast("timestamp_ntz")
