"""DuckDB SQL fragments used by the reference SQL of each query.

The reference SQL states what a query returns, independently of the Spark
plan, over views named after the landed tables; tests run it with DuckDB and
compare results.
"""

# The order day of order_date text: M/d/yyyy or yyyy-MM-dd after trimming,
# naming a real calendar day; NULL otherwise.
ORDER_DAY = """(CASE
  WHEN regexp_full_match(trim({c}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
    THEN try_strptime(trim({c}), '%m/%d/%Y')::DATE
  WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    THEN try_strptime(trim({c}), '%Y-%m-%d')::DATE
END)"""

# Line revenue: quantity * price unless either is NULL or price is NaN.
LINE_REVENUE = "(CASE WHEN NOT isnan(price) THEN quantity * price END)"

# Exact revenue of a line, rounded to 6 decimals.
REVENUE_KEY = f"({LINE_REVENUE})::DECIMAL(38,6)"

# Sum of line revenue as double, 0.0 when there is none.
REVENUE_SUM = f"coalesce(sum({REVENUE_KEY}), 0)::DOUBLE"


def order_day(col: str = "order_date") -> str:
    return ORDER_DAY.format(c=col)
