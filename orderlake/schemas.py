"""Declared schemas of the landed tables and of the enriched detail table.

Sources are always read with these schemas, never inferred, so a landed batch
with an unexpected type fails at the scan instead of silently changing a
report.
"""

from pyspark.sql import types as T

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])
ORDER_LINE_COLUMNS = [f.name for f in ORDER_LINES.fields]

GEO = T.StructType([
    T.StructField("lat", T.StringType()),
    T.StructField("lng", T.StringType()),
])
ADDRESS = T.StructType([
    T.StructField("street", T.StringType()),
    T.StructField("suite", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("geo", GEO),
])
COMPANY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("catch_phrase", T.StringType()),
    T.StructField("bs", T.StringType()),
])
USER_PROFILES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("address", ADDRESS),
    T.StructField("phone", T.StringType()),
    T.StructField("website", T.StringType()),
    T.StructField("company", COMPANY),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PROFILE_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("request_path", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

# The profile fields the sales join keeps, in output order.
PROFILE_JOIN_COLUMNS = ["name", "username", "email", "lat", "lng"]

# The enriched detail table: order lines, profile fields, derived columns.
DETAIL_COLUMNS = [
    "order_id", "customer_id", "product_id", "quantity", "price", "order_date",
    "source_file", "ingested_at", "name", "username", "email", "lat", "lng",
    "total_sales", "month", "quarter",
]

TABLE_SCHEMAS = {
    "order_lines": ORDER_LINES,
    "user_profiles": USER_PROFILES,
    "csv_lines": CSV_LINES,
    "profile_payloads": PROFILE_PAYLOADS,
    "products": PRODUCTS,
    "events": EVENTS,
}

DETAIL = T.StructType(
    [T.StructField("order_date", T.TimestampNTZType()) if f.name == "order_date" else f
     for f in ORDER_LINES.fields]
    + [T.StructField(c, T.StringType()) for c in PROFILE_JOIN_COLUMNS]
    + [T.StructField("total_sales", T.DoubleType()), T.StructField("month", T.IntegerType()),
       T.StructField("quarter", T.IntegerType())])
