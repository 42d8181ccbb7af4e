"""Cluster embeddings around centroids, in whole numbers and exactly.

The nearest centroid is found by an equal-average equal-variance search.  A
vector x with n components, sum S and deviation V (the length of x minus its
mean) is at least this far from a centroid c:

    |x - c|^2  >=  (S(x) - S(c))^2 / n  +  (V(x) - V(c))^2

Centroids are sorted by their mean.  Each vector starts at the centroid whose
mean is next to its own and goes outward on both sides.  It stops once the
first term alone exceeds the best distance so far, skips a centroid that both
terms rule out, and takes the exact integer distance to any other.

Only centroids and one sum per centroid and component reach Spark's driver,
so its share does not grow with the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.llm.tables import read_table, stored

CENTROIDS = 16
ROUNDS = 3
COMPONENTS = 64
SCALE = 64
LIMIT = 2**24  # largest component in whole numbers: squares of sums then fit 64 bits

_ASSIGNED = "vec_id long, cluster int, distance long"


def whole_vectors(embeddings: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector`` with ``floor(scale * x)`` for every component x.

    Vectors that are null, have another length or hold null or non-finite
    components are left out.  Results beyond ``LIMIT`` are set to it.
    """
    x = F.col("embedding").cast("array<double>")
    sound = (F.size(x) == components) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    held = F.transform(x, lambda v: F.floor(F.greatest(F.lit(-float(LIMIT)), F.least(F.lit(float(LIMIT)), v * scale))).cast("int"))
    return embeddings.filter(sound).select("vec_id", held.alias("vector"))


def first_centroids(vectors: DataFrame, count: int = CENTROIDS, seed: int = 1) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.select(key.alias("key"), "vector").orderBy("key", "vector").limit(count).collect()
    return np.array([r["vector"] for r in rows], dtype=np.int64)


class NearestCentroid:
    """Finds the nearest of some whole-number centroids; of equally near ones the first."""

    def __init__(self, centroids: np.ndarray):
        self.number = np.argsort(centroids.sum(axis=1), kind="stable")
        self.centroids = centroids[self.number]
        self.sums, self.deviations = self._measures(self.centroids)

    @staticmethod
    def _measures(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = vectors.sum(axis=1)
        spread = (vectors.astype(np.float64)**2).sum(axis=1) - sums.astype(np.float64)**2 / vectors.shape[1]
        return sums, np.sqrt(np.maximum(spread, 0))

    def find(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and squared distance to it, per row."""
        size = vectors.shape[1]
        sums, deviations = self._measures(vectors)
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        nearest = np.full(len(vectors), len(self.number))
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        going = np.arange(len(vectors))
        far = np.iinfo(np.int64).max
        while len(going):
            up, down = above[going], below[going]
            # the next centroid outward is the one whose sum is closer, on either side
            gap_up = np.where(up < len(self.sums), np.abs(self.sums[np.minimum(up, len(self.sums) - 1)] - sums[going]), far)
            gap_down = np.where(down >= 0, np.abs(sums[going] - self.sums[np.maximum(down, 0)]), far)
            gap, upward = np.minimum(gap_up, gap_down), gap_up <= gap_down
            ended = gap == far
            by_mean = np.where(ended, 0, gap)**2  # size times the least squared distance
            open_ = ~ended & (by_mean // size <= best[going])
            going, upward, by_mean = going[open_], upward[open_], by_mean[open_]
            at = np.where(upward, above[going], below[going])
            above[going[upward]] += 1
            below[going[~upward]] -= 1
            bound = by_mean / size + (deviations[going] - self.deviations[at])**2
            near = bound * (1 - 1e-9) - 1 <= best[going]  # leaves room for the rounding of the bound
            row, at = going[near], at[near]
            distance = ((vectors[row] - self.centroids[at])**2).sum(axis=1)
            number = self.number[at]
            closer = (distance < best[row]) | ((distance == best[row]) & (number < nearest[row]))
            best[row[closer]] = distance[closer]
            nearest[row[closer]] = number[closer]
        return nearest, best


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, one per row."""
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(batch.num_rows, -1)


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance``: every vector's nearest centroid and squared distance to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NearestCentroid(centroids)
        for batch in filter(len, batches):
            cluster, distance = search.find(_matrix(batch))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").cast(pa.int64()), pa.array(cluster, pa.int32()),
                                              pa.array(distance, pa.int64())], names=["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(run, _ASSIGNED)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the floor of its vectors' mean; those without vectors stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NearestCentroid(centroids)
        rows, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros_like(centroids)
        for batch in filter(len, batches):
            x = _matrix(batch)
            cluster, _ = search.find(x)
            order = np.argsort(cluster, kind="stable")
            found, start = np.unique(cluster[order], return_index=True)
            sums[found] += np.add.reduceat(x[order], start, axis=0)
            rows += np.bincount(cluster, minlength=len(rows))
        cluster = np.nonzero(rows)[0]
        yield pa.RecordBatch.from_pandas(pd.DataFrame({
            "cluster": np.repeat(cluster, centroids.shape[1]).astype("int32"),
            "place": np.tile(np.arange(centroids.shape[1], dtype="int32"), len(cluster)),
            "total": sums[cluster].ravel(), "n": np.repeat(rows[cluster], centroids.shape[1])}), preserve_index=False)

    sums = vectors.mapInArrow(run, "cluster int, place int, total long, n long").groupBy("cluster", "place").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"))
    out = centroids.copy()
    for r in sums.collect():  # one row per centroid and component
        out[r["cluster"], r["place"]] = r["total"] // r["n"]
    return out


def cluster_vectors(embeddings: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS,
                    components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Cluster ``embeddings(vec_id, embedding)`` around ``count`` centroids.

    Returns ``vec_id, cluster, distance`` (squared), the distances summed over
    the cluster and over all vectors (``cluster_inertia``, ``inertia``), and the
    cluster's ``centroid``.  Unusable vectors have no row (see
    :func:`whole_vectors`).  Each repeated row counts.  With fewer vectors than
    ``count`` there are as many centroids as vectors, and none without vectors.
    """
    vectors = stored(whole_vectors(embeddings, components, scale))
    centroids = first_centroids(vectors, count)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), *(F.lit(0).cast("long").alias(c) for c in (
            "distance", "cluster_inertia", "inertia")), F.col("vector").cast("array<long>").alias("centroid"))
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    assigned = assign(vectors, centroids)
    inertia = {r["cluster"]: r["total"] for r in
               assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}  # one row per centroid
    about = vectors.sparkSession.createDataFrame(
        [(c, inertia.get(c, 0), sum(inertia.values()), x.tolist()) for c, x in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def vector_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with a digest of its centroid."""
    clusters = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return clusters.withColumn("centroid_sha256", digest).drop("centroid")
