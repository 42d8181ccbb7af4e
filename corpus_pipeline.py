"""Turn raw documents into a training corpus, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
is written as Parquet before the next stage reads it.  All stages but the last
return the columns of ``documents``; the last adds each document's place in the
mixture of sources.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.llm.decontamination import without_passages
from orderlake.llm.line_dedup import without_repeated_passages
from orderlake.llm.mixing import mixed_documents
from orderlake.llm.near_duplicates import one_of_each_class
from orderlake.llm.tables import read_table
from orderlake.llm.toxicity import without_toxic
from orderlake.session import checkpointed, shared_root


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_toxic(docs, read_table(spark, tables_dir, "labels"))


def delete_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return one_of_each_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_passages(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeats),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix),
]


def written_stages(spark: SparkSession, tables_dir: str) -> Iterator[tuple[str, DataFrame, DataFrame]]:
    """Apply the stages to the documents table: each one's name, input and written result."""
    folder = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        before, docs = docs, spark.read.parquet(path)
        yield name, before, docs


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    *_, (_, _, docs) = written_stages(spark, tables_dir)
    return docs


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each stage does to the documents of each source.

    Runs the pipeline and returns ``source, step, stage``, the ``documents`` that
    the stage was given, and how many of them it ``dropped`` or ``changed``.
    """
    def digests(docs: DataFrame) -> DataFrame:
        return checkpointed(docs.select("doc_id", "source", F.xxhash64("text").alias("old")))  # each text is read once

    report = given = None
    for step, (name, before, after) in enumerate(written_stages(spark, tables_dir), 1):
        given = digests(before) if given is None else given
        left = digests(after)
        rows = given.join(left.select("doc_id", F.col("old").alias("new")), "doc_id", "left")
        counts = rows.groupBy("source").agg(
            F.count(F.lit(1)).alias("documents"), F.count_if(F.col("new").isNull()).alias("dropped"),
            F.count_if(F.col("new") != F.col("old")).alias("changed"))
        counts = counts.select("source", F.lit(step).alias("step"), F.lit(name).alias("stage"), "documents", "dropped", "changed")
        report = counts if report is None else report.unionByName(counts)
        given = left
    return report
