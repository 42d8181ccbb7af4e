"""Find benchmark passages in documents with spaced seeds.

A seed is a mask over neighbouring words: the words under a 1 are hashed, the
words under a 0 are ignored.  A passage that was copied with some words
replaced still agrees with its source under some mask at some place, where
plain word n-grams would all be broken.  Every place of every document is
looked up by the words that all masks keep; where the benchmark has them too, it
is hashed under every mask and joined to the hashes of the benchmark.  Around each
hit the words are then compared one by one, and the hit counts when enough of
them agree.  Items too short for that are looked up as a whole, and all their
words must agree.

All of it is DataFrame expressions.  The benchmark is the small side: its seeds
are counted first and broadcast in blocks of at most ``BLOCK_SEEDS`` rows, so a
benchmark of any size fits, with one pass over the documents per block.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderlake.llm.tables import read_table

MASKS = ("11101011", "110100111")
CORE = "".join("1" if set(bits) == {"1"} else "0" for bits in zip(*MASKS))  # the words that all masks keep
MARGIN = 3          # words compared on either side of a hit
MIN_COMPARED = 12   # least words that a comparison must have
MIN_WORDS = 3       # least words of an item; one or two words are no passage
MIN_EQUAL = 0.8     # least share of them that must agree
BLOCK_SEEDS = 100_000
PIECE = 256         # places of a text that are hashed as one row

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_array(text: Column) -> Column:
    """Hashes of the lower-cased words; a text that begins or ends with a separator has an empty word there."""
    return F.transform(F.split(F.lower(text), SEPARATORS), lambda word: F.xxhash64(word))


def _places(df: DataFrame, *columns: str) -> DataFrame:
    """One row per place of every text where seeds begin: the given columns, ``around``, ``at``, ``place``, ``core``.

    Texts are cut into pieces of ``PIECE`` places first, so a row never
    carries more than a piece.  ``around`` holds the piece's words with a
    margin, the seeds begin at its word ``at``, which is word ``place`` of
    the text.  ``core`` hashes the words that all masks keep.
    """
    span = max(map(len, MASKS))
    # the outer generators keep the optimizer from computing the arrays a second time to filter empty ones
    starts = F.when(F.size("words") >= span, F.sequence(F.lit(0), F.size("words") - span, F.lit(PIECE)))
    pieces = df.select(*columns, "words", F.explode_outer(starts).alias("first")).select(
        *columns, F.greatest(F.col("first") - MARGIN, F.lit(0)).alias("begin"), "first",
        F.slice("words", F.greatest(F.col("first") - MARGIN, F.lit(0)) + 1, PIECE + span + 2 * MARGIN).alias("around"))
    # one row per place before anything is hashed: so the hashes are compiled code, not functions over arrays
    places = F.sequence(F.col("first") - F.col("begin"),
                        F.least(F.col("first") - F.col("begin") + PIECE - 1, F.size("around") - span))
    each = pieces.select(*columns, "around", (F.col("first") - F.col("begin")).alias("margin"), "first",
                         F.explode_outer(places).alias("at")).filter(F.col("at").isNotNull())
    return each.select(*columns, "around", "at", (F.col("first") + F.col("at") - F.col("margin")).alias("place"),
                       _hash_under(CORE).alias("core"))


def _hash_under(mask: str) -> Column:
    return F.xxhash64(*[F.get("around", F.col("at") + k) for k, bit in enumerate(mask) if bit == "1"])


def _seeds(places: DataFrame) -> DataFrame:
    """The rows of :func:`_places` once per mask, with their ``seed``."""
    return places.select("*", F.explode(F.array(*[F.xxhash64(F.lit(mask), _hash_under(mask)) for mask in MASKS])).alias("seed"))


def _whole_items(docs: DataFrame, items: DataFrame) -> list[DataFrame]:
    """``doc_id, item_id, place, last`` wherever a document holds all words of a short item in order."""
    short = items.filter(F.size("words") < MIN_COMPARED).select(
        "item_id", F.filter("words", lambda word: word != F.xxhash64(F.lit(""))).alias("item_words"))
    short = short.select("*", F.size("item_words").alias("n"), F.xxhash64("item_words").alias("seed")).filter(
        F.col("n") >= MIN_WORDS).distinct()
    counts = {r["n"]: r["count"] for r in short.groupBy("n").count().collect()}  # fewer than MIN_COMPARED lengths
    if not counts:
        return []
    starts = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1, F.lit(PIECE)))
    pieces = docs.select("doc_id", "words", F.explode_outer(starts).alias("first")).select(
        "doc_id", "first", F.slice("words", F.col("first") + 1, PIECE + max(counts) - 1).alias("around"))
    places = F.sequence(F.lit(0), F.least(F.lit(PIECE), F.size("around")) - 1)

    def of_length(n: int) -> Column:
        return F.transform(places, lambda i: F.struct(
            F.lit(n).alias("n"), i.alias("at"), F.xxhash64(F.slice("around", i + 1, n)).alias("seed")))

    runs = pieces.filter(F.col("first").isNotNull()).select(
        "doc_id", "first", "around", F.explode_outer(F.concat(*map(of_length, sorted(counts)))).alias("run")).select(
        "doc_id", "first", "around", "run.*")
    blocks = math.ceil(sum(counts.values()) / BLOCK_SEEDS)
    return [runs.join(F.broadcast(short.filter(F.pmod("seed", F.lit(blocks)) == block)), ["n", "seed"])
            .filter(F.slice("around", F.col("at") + 1, F.col("n")) == F.col("item_words"))
            .select("doc_id", "item_id", (F.col("first") + F.col("at")).alias("place"),
                    (F.col("first") + F.col("at") + F.col("n") - 1).alias("last")) for block in range(blocks)]


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that share a passage.

    ``hits`` counts the verified places, ``first_word`` and ``last_word`` span
    them in the document.  Items of fewer than ``MIN_COMPARED`` words are found
    where they stand word for word.  Items of fewer than ``MIN_WORDS`` words
    and null texts share nothing.  Repeated documents with one id are reported
    once.
    """
    items = benchmark.select("item_id", word_array(F.col("text")).alias("words"))
    seeds = _seeds(_places(items, "item_id")).select(
        "seed", "core", "item_id", F.col("around").alias("item_words"), F.col("at").alias("item_at")).distinct()
    blocks = max(1, math.ceil(seeds.count() / BLOCK_SEEDS))
    words = docs.select("doc_id", word_array(F.col("text")).alias("words"))
    texts = _places(words, "doc_id")
    span = max(map(len, MASKS))
    compared = F.filter(F.sequence(F.lit(-MARGIN), F.lit(span + MARGIN - 1)),
                        lambda j: (F.col("item_at") + j >= 0) & (F.col("item_at") + j < F.size("item_words")))
    equal = F.filter(compared, lambda j: (F.col("at") + j >= 0)
                     & (F.get("item_words", F.col("item_at") + j) == F.get("around", F.greatest(F.col("at") + j, F.lit(0)))))
    found = []
    for block in range(blocks):
        part = seeds.filter(F.pmod("seed", F.lit(blocks)) == block)
        # few places share even the core with the benchmark, and only those are hashed under every mask
        near = texts.join(F.broadcast(part.select("core").distinct()), "core", "left_semi")
        hits = _seeds(near).drop("core").join(F.broadcast(part), "seed").select(
            "doc_id", "item_id", "place", F.size(compared).alias("compared"), F.size(equal).alias("equal"))
        hits = hits.filter((F.col("compared") >= MIN_COMPARED) & (F.col("equal") >= MIN_EQUAL * F.col("compared")))
        found.append(hits.select("doc_id", "item_id", "place", (F.col("place") + span - 1).alias("last")))
    return functools.reduce(DataFrame.unionByName, found + _whole_items(words, items)).groupBy("doc_id", "item_id").agg(
        F.count(F.lit(1)).alias("hits"), F.min("place").cast("long").alias("first_word"),
        F.max("last").cast("long").alias("last_word"))


def contaminated_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that hold passages of benchmark items."""
    return find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, with all their columns."""
    leaked = find_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
