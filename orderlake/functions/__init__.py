"""Column expressions shared by every job (all JVM-side, codegen friendly)."""

from orderlake.functions.dates import order_day, order_day_timestamp, strip_space
from orderlake.functions.money import exact_part, far_part, line_revenue, revenue_key

__all__ = [
    "order_day", "order_day_timestamp", "strip_space",
    "exact_part", "far_part", "line_revenue", "revenue_key",
    
]
