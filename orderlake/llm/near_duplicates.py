"""Near-duplicate documents: all pairs with high Jaccard similarity of word shingles.

1. Texts with equal sets of five-word shingles make one class, which goes on as
   one text.
2. Each class gets 128 MinHash values; 48 bands of six of them are its keys.  Two
   texts with similarity 0.8 share a key with probability 0.99999, those with
   higher similarity even more surely.
3. Texts that share keys, directly or over others, are a cluster of candidates.
4. Within clusters pairs are compared by Bayesian pruning: 16 MinHash values at
   a time, a pair is dropped as soon as the posterior probability that its
   similarity reaches the threshold falls below ``TOLERANCE``.
5. The pairs that are left are verified with their exact shingle sets.

No pairs are written out: tasks return links per text and linked groups, see
:mod:`orderlake.llm.links`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.llm.links import compare_cells, grouped
from orderlake.llm.tables import per_text, read_table
from orderlake.llm.words import shingles, word_hashes
from orderlake.operators.graph import connected_components
from orderlake.session import checkpointed, release_finished

MIN_SIMILARITY = 0.8
HASHES, BANDS, BAND_HASHES = 128, 48, 6
STEP = 16           # MinHash values compared between two prunings
TOLERANCE = 1e-5    # least posterior probability of a pair that goes on

_random = np.random.default_rng(20)
_FLIP = _random.integers(0, 2**32, HASHES, dtype=np.uint32)
_FACTOR = _random.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_CHOSEN = np.stack([_random.permutation(HASHES)[:BAND_HASHES] for _ in range(BANDS)])
_WEIGHT = _random.integers(0, 2**62, (BANDS, BAND_HASHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def min_hashes(shingle_set: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``HASHES`` permutations of 32-bit numbers."""
    low = shingle_set.astype(np.uint32)
    best = np.full(HASHES, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(low), 2_048):
        part = low[at:at + 2_048]
        np.minimum(best, ((part[None, :] ^ _FLIP[:, None]) * _FACTOR[:, None]).min(axis=1), out=best)
    return best


def band_keys(signature: np.ndarray) -> np.ndarray:
    keys = (signature[_CHOSEN].astype(np.uint64) * _WEIGHT).sum(axis=1)
    return (keys ^ (keys >> np.uint64(29))).view(np.int64)


def fewest_agreeing(min_similarity: float, tolerance: float = TOLERANCE) -> list[int]:
    """For 16, 32, ... compared values, the least number of equal ones with which a pair goes on.

    With a uniform prior, the similarity of a pair with m of n values equal
    is Beta(m + 1, n - m + 1) distributed.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        for m in range(n + 1):
            density = np.exp(m * np.log(s / 0.8) + (n - m) * np.log((1 - s) / 0.2))
            if density[s >= min_similarity].sum() >= tolerance * density.sum():
                out.append(m)
                break
    return out


def _linker(min_similarity: float):
    fewest = fewest_agreeing(min_similarity)

    def linked(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        x, y = np.stack(a["signature"]), np.stack(b["signature"])
        agreeing = np.zeros((len(x), len(y)), dtype=np.int16)
        for k in range(STEP):
            agreeing += x[:, k, None] == y[None, :, k]
        left, right = np.nonzero(agreeing >= fewest[0])
        if a is b:
            left, right = left[left < right], right[left < right]
        agreeing = agreeing[left, right]
        for step in range(1, len(fewest)):
            at = slice(step * STEP, (step + 1) * STEP)
            for part in range(0, len(left), 65_536):
                some = slice(part, part + 65_536)
                agreeing[some] += (x[left[some], at] == y[right[some], at]).sum(axis=1).astype(np.int16)
            keep = agreeing >= fewest[step]
            left, right, agreeing = left[keep], right[keep], agreeing[keep]
        return _verify(a["shingles"].to_numpy(), b["shingles"].to_numpy(), left, right, min_similarity)

    return linked


def _verify(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray,
            min_similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs whose exact similarity reaches the threshold.

    Common shingles are counted for all pairs at once, as the product of two
    0/1 matrices over a slice of the shingles at a time.
    """
    if not len(left):
        return left, right
    rows, columns = np.unique(left), np.unique(right)
    sets = [a[i] for i in rows] + [b[j] for j in columns]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    common = np.zeros((len(rows), len(columns)), dtype=np.float32)
    for first in range(0, int(code[-1]) + 1, 4_096):
        lo, hi = np.searchsorted(code, [first, first + 4_096])
        present = np.zeros((len(sets), 4_096), dtype=np.float32)
        present[owner[lo:hi], code[lo:hi] - first] = 1
        common += present[:len(rows)] @ present[len(rows):].T
    i, j = np.searchsorted(rows, left), np.searchsorted(columns, right)
    shared = common[i, j].astype(np.float64)
    enough = shared >= min_similarity * (sizes[i] + sizes[len(rows) + j] - shared) - 1e-9
    return left[enough], right[enough]


def _keys():
    def of(text: bytes | None) -> tuple:
        found = shingles(word_hashes(text))
        if not len(found):
            return None, None, None
        with np.errstate(over="ignore"):
            # the set's identity: two sums over its members
            same = [int(found.sum().view(np.int64)), int((found * (found >> np.uint64(7))).sum().view(np.int64))]
        return same[0], same[1], band_keys(min_hashes(found))
    return of


def _features():
    def of(text: bytes | None) -> tuple:
        found = shingles(word_hashes(text))
        return min_hashes(found).view(np.int32), found.view(np.int64)
    return of


def _contracted(edges: DataFrame) -> DataFrame:
    """Fewer edges with the same components: elsewhere a text's smallest neighbour stands for it.

    Members of a large group share many keys, but few smallest neighbours.
    """
    nearest = checkpointed(edges.groupBy("src").agg(F.min("dst").alias("near")))
    of_hub = nearest.select(F.col("src").alias("dst"), F.col("near").alias("far"))
    moved = edges.join(nearest, "src").join(of_hub, "dst", "left").select(
        F.col("near").alias("src"), F.coalesce("far", "dst").alias("dst"))
    return nearest.select("src", F.col("near").alias("dst")).union(moved.filter("src != dst")).distinct()


def near_duplicates(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id, class_id, n_links`` for every document.

    ``n_links`` is the number of other documents with similarity of at least
    ``min_similarity``; ``class_id`` is the smallest id that can be reached
    over links.  Texts of one to four words are one shingle; null texts and
    texts without words link with nothing.  Rows that repeat an id and its text
    are one document.
    """
    texts = checkpointed(per_text(docs, _keys, "same_a long, same_b long, bands array<long>"))
    classes = texts.filter("same_a is not null").groupBy("same_a", "same_b").agg(
        F.min("doc_id").alias("item"), F.count_distinct("doc_id").alias("copies"), F.first("bands").alias("bands"))
    classes = checkpointed(classes)
    bands = classes.select("item", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("item").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    edges = checkpointed(bands.join(shared, "band").filter("item != hub")
                         .select(F.col("item").alias("src"), F.col("hub").alias("dst")).distinct())
    edges = checkpointed(_contracted(edges))
    release_finished(docs.sparkSession)
    ends = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    clusters = connected_components(ends, edges)
    members = clusters.select(F.col("id").alias("item"), F.col("component").alias("cell")).join(
        classes.select("item", "copies"), "item")
    candidates = docs.select("doc_id", "text").join(members, F.col("doc_id") == F.col("item")).select(
        F.struct("item", "cell", "copies").alias("member"), "text")
    features = per_text(candidates, _features, "signature array<int>, shingles array<long>", key="member").select(
        "member.*", F.lit(False).alias("visitor"), "signature", "shingles").dropDuplicates(["item"])
    links = grouped(compare_cells(features, _linker(min_similarity)))
    release_finished(docs.sparkSession)
    known = classes.select("same_a", "same_b", "item", "copies").join(links, "item", "left")
    return texts.select("doc_id", "same_a", "same_b").distinct().join(known, ["same_a", "same_b"], "left").select(
        "doc_id", F.coalesce("component", "item", "doc_id").alias("class_id"),
        F.coalesce(F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of every near-duplicate class, with all columns."""
    extra = near_duplicates(docs).filter("class_id != doc_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
