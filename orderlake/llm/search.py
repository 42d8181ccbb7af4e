"""Rank documents for short queries by the words that both hold.

Term weights and document lengths follow the whole corpus, and all scores are
whole numbers, so a ranking never depends on how rows are spread.

The documents are searched block by block, one query term at a time, rarest
terms first.  Each document with a term gets an accumulator for its score.
Once the terms that are left could not lift a new document to the k-th best
score so far, no more accumulators are made; those there are go on being
updated, so the scores of all survivors are exact.  Frequent words, which
nearly all documents hold, thus cost little.  A block returns its best
documents for each query, and the best of all blocks are the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from orderlake.llm.tables import per_text, read_table, stored
from orderlake.llm.words import split_words

TOP = 10
QUERY_BLOCK_TERMS = 500_000  # query terms that are searched at once, and held by each task
_FOUND = "item_id long, doc_id long, score long"


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id, term``: the distinct words of each query; rows that share an id are one query."""
    words = per_text(queries, lambda: lambda text: (list(set(split_words(text))),), "term array<binary>", key="item_id")
    return words.select("item_id", F.explode("term").alias("term")).distinct()


def postings(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """``doc_id, n, place, tf``: each document's number of words, and how often it holds which of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    def reader():
        place = shared.value

        def read(text: bytes | None) -> tuple[int, list, list]:
            words = split_words(text)
            held = [(place[w], c) for w, c in Counter(words).items() if w in place]
            return len(words), [p for p, _ in held], [c for _, c in held]

        return read

    return per_text(docs, reader, "n long, place array<int>, tf array<long>")


class BlockSearch:
    """The postings of a block of documents by term, ready for many queries."""

    def __init__(self, doc_ids: np.ndarray, doc: np.ndarray, place: np.ndarray, impact: np.ndarray):
        order = np.argsort(place, kind="stable")
        self.doc_ids, self.doc, self.impact = doc_ids, doc[order], impact[order]
        self.places, self.start = np.unique(place[order], return_index=True)
        self.end = np.append(self.start[1:], len(order))
        self.most = np.maximum.reduceat(self.impact, self.start) if len(order) else self.impact
        self.score = np.zeros(len(doc_ids), dtype=np.int64)

    def best(self, places: np.ndarray, weights: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents (as positions) and scores of the best ``top``, for terms sorted rarest first."""
        at = np.searchsorted(self.places, places)
        here = at < len(self.places)
        here[here] = self.places[at[here]] == places[here]
        at, weights = at[here], weights[here]
        # what the terms from each one on could add to a document at most
        rest = np.cumsum((self.most[at] * weights)[::-1])[::-1]
        score, made, creating = self.score, [], True
        for k, (term, weight) in enumerate(zip(at.tolist(), weights.tolist(), strict=True)):
            docs = self.doc[self.start[term]:self.end[term]]
            gain = self.impact[self.start[term]:self.end[term]] * weight
            if creating and k:
                held = np.concatenate(made)
                made = [held]
                if len(held) >= top and rest[k] < np.partition(score[held], len(held) - top)[len(held) - top]:
                    creating = False
            if creating:
                made.append(docs[(score[docs] == 0) & (gain > 0)])
            else:
                alive = score[docs] > 0
                docs, gain = docs[alive], gain[alive]
            score[docs] += gain
        held = np.concatenate(made) if made else np.zeros(0, dtype=np.int64)
        scores = score[held].copy()
        score[held] = 0
        if len(held) > top:  # keeps all that tie with the last
            keep = scores >= np.partition(scores, len(scores) - top)[len(scores) - top]
            held, scores = held[keep], scores[keep]
        order = np.lexsort((self.doc_ids[held], -scores))[:top]
        return held[order], scores[order]


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents of each query: ``item_id, rank, doc_id, score``.

    Takes ``docs(doc_id, text)`` and ``queries(item_id, text)``.  Words are runs
    of ASCII letters and digits and non-ASCII characters, A-Z lower-cased; null
    texts have none.  Equal scores are ranked by ascending doc_id, documents
    without a score above 0 are left out, and each repeated row of a document is
    a document of its own.
    """
    terms = stored(query_terms(queries.filter(F.col("item_id").isNotNull())))
    blocks = max(1, -(-terms.count() // QUERY_BLOCK_TERMS))
    part = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = None
    for block in range(blocks):
        one = _search_block(docs.select("doc_id", "text"), terms.filter(part == block), top)
        found = one if found is None else found.unionByName(one)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def _search_block(docs: DataFrame, terms: DataFrame, top: int) -> DataFrame:
    asked = terms.toPandas()  # QUERY_BLOCK_TERMS rows, about
    words = sorted(set(map(bytes, asked["term"])))
    index = stored(postings(docs, words))
    total = index.agg(F.count(F.when(F.col("n") > 0, 1)).alias("docs"), F.sum("n").alias("words")).first()
    n_docs, n_words = total["docs"], max(total["words"] or 0, 1)
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.count(F.lit(1)) + 1)))
    rows = (index.select(F.explode("place").alias("place")).groupBy("place")
            .agg(F.count(F.lit(1)).alias("df"), weight.alias("weight")).toPandas())  # one row per query term
    number = {w: i for i, w in enumerate(words)}
    asked["place"] = [number[bytes(t)] for t in asked["term"]]
    asked = asked.merge(rows, on="place").sort_values(["item_id", "df", "place"])
    cuts = np.flatnonzero(np.diff(asked["item_id"])) + 1 if len(asked) else []
    items = [int(i) for i in asked["item_id"].drop_duplicates()]
    plan = list(zip(items, np.split(asked["place"].to_numpy(np.int64), cuts),
                    np.split(asked["weight"].to_numpy(np.int64), cuts), strict=False))
    shared = docs.sparkSession.sparkContext.broadcast(plan)
    length = F.expr(f"100 - 90 + ((90 * n * {n_docs}L) div {n_words}L)")
    impact = F.transform("tf", lambda tf: F.call_function("div", 1_000_000_000 * tf, 1000 * tf + 8 * F.col("m")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["place"].map(len).to_numpy()
            if not sizes.sum():
                continue
            ids = batch["doc_id"].to_numpy()
            block = BlockSearch(ids, np.repeat(np.arange(len(batch)), sizes),
                                np.concatenate(batch["place"].to_list()), np.concatenate(batch["impact"].to_list()))
            out = [(item, *block.best(places, weights, top)) for item, places, weights in shared.value]
            yield pd.DataFrame({"item_id": np.repeat([o[0] for o in out], [len(o[1]) for o in out]),
                                "doc_id": ids[np.concatenate([o[1] for o in out])],
                                "score": np.concatenate([o[2] for o in out])})

    return index.withColumn("m", length).select("doc_id", "place", impact.alias("impact")).mapInPandas(run, _FOUND)


def ranked_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
