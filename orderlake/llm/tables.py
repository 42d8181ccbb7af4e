"""Readers of the corpus tables and the Arrow glue that the operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from orderlake.session import shared_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def per_text(docs: DataFrame, function: Callable[[], Callable[[bytes | None], tuple]],
             schema: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Apply a function to every text, a batch of rows at a time.

    ``function()`` runs once per task and returns the function from a text
    (UTF-8 bytes, or None) to the values of ``schema``'s columns.  The
    result holds ``key`` and those columns.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    out = T.StructType.fromDDL(f"key {docs.schema[key].dataType.simpleString()}, {schema}")
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = function()
        for batch in batches:
            if batch.num_rows == 0:
                continue
            values = list(zip(*(apply(t.as_py()) for t in batch.column(1)), strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(v, type=f.type)
                                    for v, f in zip(values, list(arrow)[1:], strict=True))], schema=arrow)

    return rows.mapInArrow(run, out).withColumnRenamed("key", key)



def stored(df: DataFrame) -> DataFrame:
    """Write wide rows to a Parquet table under the shared folder and read them back.

    Cuts the lineage like ``checkpoint()``, but compressed and by column; each
    call writes a folder of its own.
    """
    path = f"{shared_root(df.sparkSession)}/corpus-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
