"""Exact near-duplicate search among embeddings by a metric range join.

Vectors of length 1 with cosine c are sqrt(2 - 2c) apart, so near duplicates
lie within a fixed range r.  Pivots split the space into cells, each vector's
home being the nearest pivot's.  By the triangle inequality a vector y can only
be within r of one at home with pivot i if it is at most r beyond the border
between i and its own pivot j:

    (d(y, i)^2 - d(y, j)^2) / (2 d(i, j)) <= r

It is copied to those cells, once per pair of cells, and each cell is joined on
its own.  No link is missed, whatever the pivots are.

Where vectors form no clusters, few borders are out of reach and most cells get
most vectors.  Every copy costs far more than its comparisons, so cells and the
blocks that are compared at once are large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.llm.links import compare_cells, grouped
from orderlake.llm.tables import read_table
from orderlake.session import checkpointed

MIN_COSINE = 0.95
CELL_VECTORS = 8_192    # vectors per cell to aim at
BLOCK_VECTORS = 2_048   # vectors compared with as many others at once
MAX_PIVOTS = 512        # bounds what every task holds
SAMPLE = 4_096          # vectors that pivots are chosen from


def _unit(vectors) -> np.ndarray:
    x = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps squares of huge and tiny numbers finite
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each next pivot is the one farthest from those before."""
    chosen, nearest = [0], sample @ sample[0]
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def near_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links of every vector with cosine of at least ``min_cosine``, and the groups they make.

    Takes ``embeddings(vec_id, embedding)`` and returns ``vec_id, n_links,
    component_id, kept``.  Vectors that are null, zero or empty or hold null
    or non-finite numbers link with nothing; nor do vectors of different
    length.  Equal vectors are compared as one.  Rows that repeat an id are one
    vector if equal.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).distinct()
    sound = (F.exists("vector", lambda x: x != 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = rows.select("vec_id", F.when(sound, F.col("vector")).alias("vector"))
    rows = rows.withColumn("same", F.when(F.col("vector").isNotNull(), F.struct(
        F.xxhash64("vector").alias("a"), F.hash("vector").alias("b"))))
    classes = checkpointed(rows.filter(F.col("vector").isNotNull()).groupBy("same").agg(
        F.min("vec_id").alias("item"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")))
    links = grouped(_search(classes, min_cosine))
    known = classes.select("same", "item", "copies").join(links, "item", "left")
    alone = F.coalesce("component", "item", "vec_id")
    return rows.select("vec_id", "same").join(known, "same", "left").select(
        "vec_id", F.coalesce(F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        alone.alias("component_id"), (F.col("vec_id") == alone).alias("kept"))


def _search(classes: DataFrame, min_cosine: float) -> DataFrame:
    reach = math.sqrt(2 - 2 * min_cosine) + 1e-9
    lengths = {r["n"]: r["count"] for r in classes.groupBy(F.size("vector").alias("n")).count().collect()}
    pivots = {}
    for length, count in lengths.items():
        sample = (classes.filter((F.size("vector") == length)
                                 & (F.pmod(F.xxhash64("item"), F.lit(1_000_000)) < 1_000_000 * SAMPLE / count))
                  .select("vector").limit(2 * SAMPLE).toPandas()["vector"])
        if len(sample):
            pivots[length] = choose_pivots(_unit(sample), min(MAX_PIVOTS, math.ceil(count / CELL_VECTORS)))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby(batch["vector"].map(len)):
                centres = pivots.get(length)
                x = _unit(part["vector"])
                if centres is None:
                    centres = np.eye(1, length)
                apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-18))
                squares = 2 - 2 * x @ centres.T
                home = squares.argmin(axis=1)
                beyond = (squares - squares[np.arange(len(x)), home][:, None]) / (2 * apart[home])
                # of two cells, the one with the smaller number compares their pairs
                inside = (beyond <= reach) & (np.arange(len(centres)) < home[:, None])
                inside[np.arange(len(x)), home] = True
                row, cell = np.nonzero(inside)
                yield pd.DataFrame({"cell": length * 10_000 + cell, "visitor": cell != home[row],
                                    "item": part["item"].to_numpy()[row], "copies": part["copies"].to_numpy()[row],
                                    "vector": list(x[row])})

    cells = classes.select("item", "copies", "vector").mapInPandas(
        assign, "cell long, visitor boolean, item long, copies long, vector array<double>")
    return compare_cells(cells, lambda a, b: np.nonzero(
        np.stack(a["vector"]) @ np.stack(b["vector"]).T >= min_cosine), BLOCK_VECTORS)


def near_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
