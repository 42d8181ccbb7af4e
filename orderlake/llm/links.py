"""Compare the members of cells pairwise, and sum the links up.

Operators on pairs first put every two items that may be linked into a common
cell.  Here cells are cut into blocks of bounded size, each pair of blocks is
one group of rows for one task, and a task returns a row per item, not per
pair: how many links it has there and the smallest item of its linked group.
So neither a task's memory nor the output grows with the square of a cell.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from orderlake.operators.graph import connected_components
from orderlake.session import checkpointed

BLOCK = 512  # most items of one cell that are compared with as many others at once, about


def compare_cells(items: DataFrame, linked: Callable[[pd.DataFrame, pd.DataFrame], tuple[np.ndarray, np.ndarray]],
                  block: int = BLOCK) -> DataFrame:
    """``item, n_links, root``: partial sums of all links, from ``items(cell, visitor, item, copies, ...)``.

    Two items of a cell are compared once unless both are visitors.
    ``linked(a, b)`` gets two blocks of rows and returns the positions of all
    linked pairs; for a block with itself ``a is b``, and pairs may come in both orders.
    ``n_links`` counts a linked item ``copies`` times.
    """
    size = items.groupBy("cell").agg(
        F.ceil(F.count(F.when(~F.col("visitor"), 1)) / block).cast("int").alias("homes"),
        F.ceil(F.count(F.when(F.col("visitor"), 1)) / block).cast("int").alias("guests"))
    spread = F.xxhash64("item")
    own = F.when(F.col("visitor"), F.col("homes") + F.pmod(spread, F.col("guests"))).otherwise(
        F.pmod(spread, F.col("homes"))).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("visitor"), F.col("homes")).otherwise(F.col("homes") + F.col("guests")) - 1)
    rows = (items.join(size, "cell").filter(F.col("homes") > 0).withColumn("own", own)
            .withColumn("other", F.explode(others))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("homes", "guests", "other"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        a = rows[rows["own"] == key[1]].reset_index(drop=True)
        b = a if key[1] == key[2] else rows[rows["own"] == key[2]].reset_index(drop=True)
        if not len(a) or not len(b):
            return pd.DataFrame({"item": [], "n_links": [], "root": []}).astype("int64")
        left, right = linked(a, b)
        if a is b:
            upper = left < right
            left, right = left[upper], right[upper]
        ids = np.concatenate([a["item"].to_numpy(), b["item"].to_numpy()])
        copies = np.concatenate([a["copies"].to_numpy(), b["copies"].to_numpy()])
        right = right + len(a)
        n = np.bincount(left, weights=copies[right], minlength=len(ids)) + np.bincount(
            right, weights=copies[left], minlength=len(ids))
        if a is b:
            ids, n = ids[:len(a)], n[:len(a)] + n[len(a):]
            right = right - len(a)
        root = _smallest_linked(ids, left, right)
        has = n > 0
        return pd.DataFrame({"item": ids[has], "n_links": n[has].astype("int64"), "root": root[has]})

    return rows.groupBy("cell", "low", "high").applyInPandas(compare, "item long, n_links long, root long")


def _smallest_linked(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each item the smallest id that it reaches over the links."""
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, left, before[right])
        np.minimum.at(root, right, before[left])
        if (root == before).all():
            return root


def grouped(partial: DataFrame) -> DataFrame:
    """``item, n_links, component`` from the partial sums of :func:`compare_cells`."""
    partial = checkpointed(partial)
    totals = partial.groupBy("item").agg(F.sum("n_links").alias("n_links"))
    edges = partial.select(F.col("item").alias("src"), F.col("root").alias("dst")).filter("src != dst").distinct()
    components = connected_components(partial.select(F.col("item").alias("id")).distinct(), edges)
    return totals.join(components.withColumnRenamed("id", "item"), "item")
