"""Stored responses of the customer profile service.

A response with status 200 carries a JSON array of profile objects.  Bodies
are decoded JVM-side with ``from_json`` and a declared nested schema.  The
parser would turn a coordinate written as a JSON number into a re-formatted
double (``40.7100`` becomes ``40.71``), so numeric ``lat`` and ``lng`` values
are first wrapped in quotes on the raw text, which keeps them exactly as
written.

A body decodes only when it is one complete JSON array: empty bodies, cut-off
text, a bare object or text after the closing bracket are errors, listed by
:func:`payload_errors`.  Decoded and failed payloads are disjoint and
together cover every payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from orderlake import schemas
from orderlake.functions import strip_space

RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("address", schemas.ADDRESS),
    T.StructField("phone", T.StringType()),
    T.StructField("website", T.StringType()),
    T.StructField("company", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("catchPhrase", T.StringType()),
        T.StructField("bs", T.StringType()),
    ])),
])
BODY = T.ArrayType(RECORD)

# "lat": 40.7128  ->  "lat": "40.7128"   (same for lng)
# Only whole JSON numbers: quoting anything else would make an invalid body valid.
_NUMERIC_COORD = r'("(?:lat|lng)"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'


def _quoted_coordinates(body: Column) -> Column:
    return F.regexp_replace(body, _NUMERIC_COORD, '$1"$2"')


def decoded(payloads: DataFrame) -> DataFrame:
    """Payloads with ``records`` (array, or null when the body does not decode)."""
    # The parser stops after the first complete value and ignores the rest.  So the
    # body is put into an object, before a last field that holds the body's hash:
    # only if that is read back was the body one whole value.
    end = F.xxhash64("body")
    wrapped = F.concat(F.lit('{"body":'), _quoted_coordinates(F.col("body")), F.lit(',"end":'), end.cast("string"), F.lit("}"))
    parsed = F.from_json(wrapped, T.StructType([T.StructField("body", BODY), T.StructField("end", T.LongType())]),
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    ok = ((F.col("status") == 200) & strip_space("body").startswith("[") & (parsed["end"] == end)
          & (F.size(F.json_object_keys(wrapped)) == 2))
    return payloads.withColumn("records", F.when(ok, parsed["body"]))


def json_profiles_scan(payloads: DataFrame) -> DataFrame:
    """One row per profile record of every decodable status-200 payload."""
    d = decoded(payloads).filter(F.col("records").isNotNull())
    rec = d.select("payload_id", "fetched_at", F.explode("records").alias("r"))
    return rec.select(
        "payload_id", "fetched_at", F.col("r.id").alias("id"), F.col("r.name").alias("name"),
        F.col("r.username").alias("username"), F.col("r.email").alias("email"),
        F.col("r.address.geo.lat").alias("lat"), F.col("r.address.geo.lng").alias("lng"))


def payload_errors(payloads: DataFrame) -> DataFrame:
    """Payloads that yield no records: failed requests and undecodable bodies."""
    d = decoded(payloads).filter(F.col("records").isNull())
    reason = (F.when(F.col("status") != 200, F.concat(F.lit("http status "), F.col("status").cast("string")))
              .when(strip_space("body") == "", F.lit("empty body"))
              .when(~strip_space("body").startswith("["), F.lit("body is not a JSON array"))
              .otherwise(F.lit("body is not complete JSON")))
    return d.select("payload_id", "status", "fetched_at", reason.alias("reason"))


def latest_records(records: DataFrame) -> DataFrame:
    """One record per non-null id: latest fetched_at, ties to the larger payload_id.

    Picked with a grouped ``max`` over a struct led by the ordering fields.
    """
    best = F.max(F.struct("fetched_at", "payload_id", "name", "username", "email", "lat", "lng"))
    return (records.filter(F.col("id").isNotNull()).groupBy("id").agg(best.alias("v"))
            .select("id", "v.name", "v.username", "v.email", "v.lat", "v.lng",
                    "v.fetched_at", "v.payload_id"))
