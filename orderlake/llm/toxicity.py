"""Grade the toxicity of texts by cumulative-link ordinal regression.

A text's severity is an ordered grade: clean, toxic or severe.  One weight
per text feature serves all thresholds between grades:

    P(grade <= k) = logistic(threshold_k - sum of the text's weights)

The features are a text's distinct words and their first four and five bytes,
so inflected forms share what is learnt about their stem.  The model is fitted
on a bounded sample of labelled texts (``SAMPLE_ROWS`` per label), over the
``MAX_FEATURES`` features whose frequency differs most between the labels;
every text is then scored in whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.llm.tables import per_text, read_table
from orderlake.llm.words import hashes_and_stems
from orderlake.session import checkpointed

GRADES = ("clean", "toxic", "severe")
SAMPLE_ROWS = 4_000    # labelled texts per label that the model is fitted on
MAX_FEATURES = 4_096
MIN_Z = 4.4            # least difference between the labels, in standard errors


def text_features(text: bytes | None) -> np.ndarray:
    """Signed 64-bit ids of the features of a text's distinct words: a row per word, with the word and its two stems."""
    _, words, *stems = hashes_and_stems([text], 4, 5)
    words, at = np.unique(words, return_index=True)
    return _ids(words, *[stem[at] for stem in stems])


def _ids(words: np.ndarray, *stems: np.ndarray) -> np.ndarray:
    return np.stack([words, *[stem ^ np.uint64(kind) for kind, stem in enumerate(stems, 1)]], axis=1).view(np.int64)


def word_features(word: bytes) -> list[int]:
    """The ids of a single word's features."""
    return text_features(word)[0].tolist()


@dataclass
class OrdinalModel:
    """Weights by feature and the rising thresholds between the grades."""

    weights: dict[int, float] = field(default_factory=dict)
    thresholds: tuple[float, ...] = (20.0, 40.0)

    def weigher(self):
        """Function from some texts to the sums of their weights."""
        ids = np.array(sorted(self.weights), dtype=np.int64)
        weights = np.array([self.weights[i] for i in ids.tolist()] + [0.0])
        low = np.zeros(2**16, dtype=bool)  # the ends of ids with a weight: most words have none
        low[ids & 0xFFFF] = True

        def weigh(texts: list[bytes | None]) -> np.ndarray:
            text, words, *stems = hashes_and_stems(texts, 4, 5)
            features = _ids(words, *stems)
            some = np.flatnonzero(low[features & 0xFFFF].any(axis=1))
            some = some[np.lexsort((words[some], text[some]))]
            text, words, features = text[some], words[some], features[some]
            first = np.ones(len(some), dtype=bool)  # a repeated word counts once
            first[1:] = (text[1:] != text[:-1]) | (words[1:] != words[:-1])
            text, features = text[first], features[first]
            at = np.searchsorted(ids, features)
            at[np.append(ids, 0)[at] != features] = len(ids)
            return np.bincount(text, weights=weights[at].sum(axis=1), minlength=len(texts))

        return weigh

    def scorer(self):
        """Function from a text to (expected severity, likeliest grade, chance of any toxicity)."""
        weigh, thresholds = self.weigher(), np.array(self.thresholds)

        def score(text: bytes | None) -> tuple[float, int, float]:
            above = _logistic(weigh([text])[0] - thresholds)  # P(grade > k)
            chances = -np.diff(np.concatenate([[1.0], above, [0.0]]))
            return float(above.sum()), int(chances.argmax()), float(above[0])

        return score


def _logistic(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -60, 60)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray,
                n_columns: int, penalty: float = 1e-3, rounds: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the cumulative-link model for sparse (row, column, value) features.

    Minimises the mean negative log-likelihood plus a squared penalty by
    gradient descent with adaptive steps.
    """
    levels = int(grades.max()) if len(grades) else 0
    # parameters: weights, first threshold, logarithms of the distances to the next ones
    p = np.zeros(n_columns + max(levels, 1))
    p[n_columns] = 1.0
    mean, spread = np.zeros_like(p), np.zeros_like(p)
    n = max(len(grades), 1)
    for step in range(1, rounds + 1):
        gaps = np.exp(p[n_columns + 1:])
        cuts = p[n_columns] + np.concatenate([[0.0], np.cumsum(gaps)])
        total = np.bincount(rows, weights=values * p[columns], minlength=n)
        edges = np.concatenate([[-60.0], cuts, [60.0]])
        upper = _logistic(np.where(grades == levels, 60.0, edges[grades + 1] - total))
        lower = _logistic(np.where(grades == 0, -60.0, edges[grades] - total))
        chance = np.maximum(upper - lower, 1e-12)
        d_upper, d_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = np.zeros_like(p)
        slope[:n_columns] = (np.bincount(columns, weights=values * (d_upper - d_lower)[rows], minlength=n_columns) / n
                             + penalty * p[:n_columns])
        by_cut = (np.bincount(grades, weights=d_lower, minlength=levels + 1)[1:]
                  - np.bincount(grades, weights=d_upper, minlength=levels + 1)[:levels]) / n
        slope[n_columns] = by_cut.sum()
        slope[n_columns + 1:] = [by_cut[k + 1:].sum() * g for k, g in enumerate(gaps)]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        p -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return p[:n_columns], p[n_columns] + np.concatenate([[0.0], np.cumsum(np.exp(p[n_columns + 1:]))])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                 max_features: int = MAX_FEATURES) -> OrdinalModel:
    """Fit the model on labelled texts: ``labels(doc_id, toxic)`` with toxic 0 or 1.

    About ``sample_rows`` texts of each label are taken by a hash of their id.
    The labels say only whether a text is toxic, so its severity is read off
    the text: the half of the toxic texts with most toxic-typical words is
    severe.  Without texts of both labels nothing can be learnt, and the
    model grades everything clean.
    """
    labels = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    have = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    keep = F.lit(False)
    for toxic, count in have.items():
        keep = keep | ((F.col("toxic") == toxic) & (chance < sample_rows / count))
    sample = labels.filter(keep).dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.struct("doc_id", "toxic").alias("doc"), "text")
    found = per_text(texts, lambda: lambda text: (text_features(text).ravel(),),
                     "feature array<long>", key="doc")
    counts = checkpointed(found.select("doc.*", F.explode("feature").alias("feature"))
                          .groupBy("doc_id", "toxic", "feature").agg(F.count(F.lit(1)).alias("n")))
    size = {r["toxic"]: r["n"] for r in
            counts.groupBy("toxic").agg(F.countDistinct("doc_id").alias("n")).collect()}
    if len(size) < 2:
        return OrdinalModel()
    share = {t: F.sum(F.when(F.col("toxic") == t, 1).otherwise(0)) / size[t] for t in (0, 1)}
    both = F.count(F.lit(1)) / sum(size.values())
    z = (share[1] - share[0]) / F.sqrt(both * (1 - both) * (1 / size[0] + 1 / size[1]) + 1e-9)
    chosen = checkpointed(counts.groupBy("feature").agg(z.alias("z")).filter(F.abs("z") >= MIN_Z)
                          .orderBy(F.abs("z").desc(), "feature").limit(max_features))
    # flat columns take a small part of the driver's memory that nested rows would
    has = (counts.join(F.broadcast(chosen), "feature")
           .select("doc_id", "toxic", "feature", "n", (F.col("z") > 0).alias("typical")).toArrow().to_pandas())
    if has.empty:
        return OrdinalModel()
    row, ids = pd.factorize(has["doc_id"], sort=True)
    column, features = pd.factorize(has["feature"], sort=True)
    n = has["n"].to_numpy(dtype=float)
    toxic = np.zeros(len(ids), dtype=int)
    toxic[row] = has["toxic"]
    typical = np.bincount(row, weights=n * has["typical"], minlength=len(ids))
    grades = toxic + ((toxic == 1) & (typical > np.median(typical[toxic == 1]) if toxic.any() else False))
    # texts without any chosen feature: clean ones tell the first threshold, toxic ones are left to it too
    rest = [int(size[t] - (toxic == t).sum()) for t in (0, 1)]
    grades = np.concatenate([grades, np.zeros(rest[0]), np.ones(rest[1])]).astype(int)
    weights, thresholds = fit_ordinal(row, column, n, grades, len(features))
    return OrdinalModel(dict(zip(features.tolist(), weights.tolist(), strict=True)), tuple(thresholds.tolist()))


def grade_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Severity of every text: its expected grade, likeliest grade and whether it is toxic.

    Null and empty texts have no words, so they get the severity of a text
    without signs of toxicity.  Repeated rows each get their own result.
    """
    scored = per_text(docs, lambda: model.scorer(), "severity double, level int, chance double")
    name = F.element_at(F.array(*map(F.lit, GRADES)), F.col("level") + 1)
    return scored.select("doc_id", "severity", name.alias("grade"), (F.col("chance") >= 0.5).alias("toxic"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity grades of all documents, learnt from the labels table."""
    docs = read_table(spark, tables_dir, "documents")
    return grade_toxicity(docs, fit_toxicity(docs, read_table(spark, tables_dir, "labels")))


def _parts(texts: Iterable[bytes | None], size: int = 2**18) -> Iterator[list[bytes | None]]:
    """The texts in lists of about ``size`` bytes, so that a batch of long texts takes little memory."""
    part, n = [], 0
    for text in texts:
        part.append(text)
        n += len(text or b"")
        if n >= size:
            yield part
            part, n = [], 0
    if part:
        yield part


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with all their columns.

    Texts are judged where their rows lie; nothing is shuffled.
    """
    model = fit_toxicity(docs, labels)

    @F.pandas_udf("boolean")
    def is_toxic(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weigh = model.weigher()
        for texts in batches:
            totals = [weigh(part) for part in _parts(texts)]
            chance = _logistic(np.concatenate([np.zeros(0), *totals]) - model.thresholds[0])
            yield pd.Series(chance >= 0.5, dtype=bool)

    return docs.filter(~is_toxic(F.col("text").cast("binary")))
