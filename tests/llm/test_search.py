"""Rankings equal a plain calculation that scores every document for every query."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from orderlake.llm import search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS = "doc_id long, text string, item_id string, score long"
QUERIES = "item_id long, text string"


def plain_ranking(docs, queries, top=10):
    counts = [(d[0], Counter(TERMS.findall((d[1] or "").translate(LOWER)))) for d in docs]
    n_docs = sum(1 for _, c in counts if c)
    n_words = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(TERMS.findall((text or "").translate(LOWER)))
    out = []
    for item, terms in asked.items():
        scores = []
        for doc, c in counts:
            m = 10 + (90 * sum(c.values()) * n_docs) // max(n_words, 1)
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                                * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c), doc))
        out += [(item, i, doc, -s) for i, (s, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_terms", [500_000, 40])
def test_ranking_equals_scoring_everything(spark, monkeypatch, block_terms):
    monkeypatch.setattr(search, "QUERY_BLOCK_TERMS", block_terms)
    rng = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(300)])
    chance = 1 / np.arange(1, 301)
    chance /= chance.sum()
    text = lambda n: " ".join(rng.choice(words, size=n, p=chance))
    docs = [(i, text(rng.integers(1, 60)), None, None) for i in range(700)]
    docs += [(1000 + i, docs[i][1], "x", 1) for i in range(30)] + [docs[5]]  # ties, and a repeated row
    docs += [(2000, None, None, None), (2001, "", None, None), (2002, "W1,w2; É w1" * 3000, None, None)]
    queries = [(i, text(12)) for i in range(25)] + [(3, "w299 É"), (50, None), (51, "nowhere"), (52, "W0!"), (52, "W0!")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")  # several blocks of documents
    try:
        got = search.search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries, QUERIES)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got)) == plain_ranking(docs, queries)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a b", None, None)], DOCS), spark.createDataFrame([(1, "a")], QUERIES)
    assert search.search(docs.limit(0), queries).count() == 0
    assert search.search(docs, queries.limit(0)).count() == 0
    assert [tuple(r) for r in search.search(docs, queries).collect()] == plain_ranking([(1, "a b")], [(1, "a")])
