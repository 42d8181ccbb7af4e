"""Delete passages of whole lines that repeat an earlier passage.

The documents' lines are sequences of line ids, and a passage is a run of lines
with at least ``MIN_WORDS`` words that would have fewer without its first or its
last line.  Runs that repeat are found in a suffix array
that is built by distributed prefix doubling: suffixes are ranked by their first
line, then by the first two, four, ... lines, each time by sorting the distinct
pairs of two neighbouring ranks.  Suffixes with one rank share their first lines,
so they are an interval of the array with that common prefix.

* Only lines that occur more than once take part, which leaves little of a corpus.
* Doubling ends once ranks reach as far as the shortest passages do.  A longer
  repeated run is the union of the passages in it, so its full extent is found
  without ranking whole documents.
* The rank of a run whose length lies between two powers of two is the pair of
  the ranks at its beginning and its end.

Of equal passages the first by document id and line stays whole; the lines of
all later ones are deleted, unless they belong to the first copy of another
repeated passage, as where copies overlap.  So every passage still stands
somewhere; a longer run may be left in parts, each where it stood first.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderlake.llm.tables import per_text, read_table
from orderlake.session import checkpointed, release_finished, shuffle_partitions

MIN_WORDS = 50


def _lines(text: bytes | None) -> tuple[list, list, list]:
    """Number, id and words of every line that has words; an id is a hash without outer white space."""
    kept = [(i, xxhash.xxh64_intdigest(line.strip()) - 2**63, len(line.split()))
            for i, line in enumerate((text or b"").split(b"\n")) if line.strip()]
    return tuple(map(list, zip(*kept, strict=True))) if kept else ([], [], [])


def shortest_passages(places: list[int], words: list[int], min_words: int) -> set[tuple[int, int]]:
    """``(place, lines)`` of the runs of neighbouring places with just enough words.

    For every place the shortest run that begins there, and the shortest that
    ends there: any longer run is a union of these.
    """
    found = set()
    first = total = 0
    for last in range(len(places)):
        if last and places[last] != places[last - 1] + 1:
            first, total = last, 0
        total += words[last]
        while total - words[first] >= min_words:
            total -= words[first]
            first += 1
        if total >= min_words:
            found.add((places[first], last - first + 1))
    first = total = 0
    last = len(places) - 1
    for first in range(len(places) - 1, -1, -1):
        if first < len(places) - 1 and places[first] != places[first + 1] - 1:
            last, total = first, 0
        total += words[first]
        while total - words[last] >= min_words:
            total -= words[last]
            last -= 1
        if total >= min_words:
            found.add((places[first], last - first + 1))
    return found


def _passages(repeated: DataFrame, min_words: int) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc, place, size) for doc, lines in zip(batch["doc_id"], batch["lines"], strict=True)
                    for place, size in sorted(shortest_passages(
                        [x["place"] for x in lines], [x["words"] for x in lines], min_words))]
            yield pd.DataFrame(rows, columns=["doc_id", "place", "size"])

    by_doc = repeated.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("place", "words"))).alias("lines"))
    kind = repeated.schema["doc_id"].dataType.simpleString()
    return by_doc.mapInPandas(find, f"doc_id {kind}, place int, size int")


def _double(ranks: DataFrame, reach: int) -> DataFrame:
    """Ranks by twice as many lines, from ``ranks(doc_id, place, rank)`` by ``reach`` lines.

    Suffixes that become unique drop out: no other one begins like them.
    """
    ahead = ranks.select("doc_id", (F.col("place") - reach).alias("place"), F.col("rank").alias("next"))
    pairs = ranks.join(ahead, ["doc_id", "place"])
    common = pairs.groupBy("rank", "next").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    # numbers that rise over sorted partitions are ranks
    ranked = checkpointed(common.repartitionByRange(shuffle_partitions(ranks.sparkSession), "rank", "next")
                          .sortWithinPartitions("rank", "next").withColumn("new", F.monotonically_increasing_id()))
    return checkpointed(pairs.join(ranked, ["rank", "next"]).select("doc_id", "place", F.col("new").alias("rank")))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, deleted``: numbers of the lines that belong to later copies of a passage only."""
    lines = per_text(docs, lambda: _lines, "line array<int>, id array<long>, words array<int>")
    lines = checkpointed(lines.select("doc_id", F.posexplode(F.arrays_zip("line", "id", "words")).alias("place", "x"))
                         .select("doc_id", "place", "x.*"))
    common = lines.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("id")
    repeated = checkpointed(lines.join(common, "id"))
    passages = checkpointed(_passages(repeated, min_words))
    longest = passages.agg(F.max("size")).first()[0] or 0
    ranks = repeated.join(passages.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", "place", F.col("id").alias("rank"))
    named, reach = None, 1
    while reach <= longest:
        begin = passages.filter((F.col("size") >= reach) & (F.col("size") < 2 * reach))
        end = ranks.select("doc_id", F.col("place").alias("last"), F.col("rank").alias("end"))
        at = (begin.join(ranks, ["doc_id", "place"]).withColumn("last", F.col("place") + F.col("size") - reach)
              .join(end, ["doc_id", "last"]).select("doc_id", "place", "size", "rank", "end"))
        named = at if named is None else named.unionByName(at)
        reach *= 2
        if reach <= longest:
            ranks = _double(ranks, reach // 2)
            release_finished(docs.sparkSession)
    if named is None:
        return docs.select("doc_id", F.array().cast("array<int>").alias("deleted")).limit(0)
    named = checkpointed(named)
    run = ["size", "rank", "end"]
    first = named.groupBy(*run).agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
    copies = named.join(first.filter("n > 1"), run).withColumn("stays", F.struct("doc_id", "place") == F.col("first"))
    places = (copies.select("doc_id", "stays", F.explode(F.expr("sequence(place, place + size - 1)")).alias("place"))
              .groupBy("doc_id", "place").agg(F.max("stays").alias("stays")).filter(~F.col("stays")))
    return (places.join(lines.select("doc_id", "place", "line"), ["doc_id", "place"])
            .groupBy("doc_id").agg(F.collect_set("line").alias("deleted")))


def delete_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All documents, without the later copies of passages in their text.

    Adds ``deleted_lines``, the number of lines that went, in place of any column
    of that name; all other columns are as they were.  Lines are equal if they are but for white space around
    them; lines without words stay and do not interrupt a passage.  Null and
    empty texts stay as they are.  Rows that repeat an id are one document.
    """
    deleted = repeated_lines(docs, min_words).select(F.col("doc_id").alias("__id"), F.col("deleted").alias("__lines"))

    def without_deleted(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__lines"))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    # the text is split as the one element of an array, so that it is split once and not for every line
    cut = F.get(F.transform(F.array(F.split("text", "\n")), without_deleted), F.lit(0))
    text = F.when(F.col("__lines").isNull(), F.col("text")).otherwise(cut)
    kept = [c for c in docs.columns if c != "deleted_lines"]
    joined = docs.join(deleted, F.col("doc_id") == F.col("__id"), "left")
    return joined.select(*[text.alias("text") if c == "text" else F.col(c) for c in kept],
                         F.when(F.col("__lines").isNull(), 0).otherwise(F.size("__lines")).alias("deleted_lines"))


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without repeated passages."""
    return delete_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages deleted; those of which nothing is left are dropped."""
    own = "deleted_lines" in docs.columns
    cleaned = delete_repeated_passages(docs.withColumnRenamed("deleted_lines", "__own") if own else docs)
    left = cleaned.filter((F.col("deleted_lines") == 0) | F.col("text").rlike(r"\S")).drop("deleted_lines")
    return (left.withColumnRenamed("__own", "deleted_lines") if own else left).select(*docs.columns)
