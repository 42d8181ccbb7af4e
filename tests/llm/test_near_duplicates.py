import random

from orderlake.llm.near_duplicates import near_duplicates, one_of_each_class
from orderlake.llm.words import split_words


def shingle_set(text):
    words = split_words((text or "").encode())
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_links_and_classes_equal_brute_force(spark):
    rng = random.Random(11)
    bases = [[f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 30, 120]))] for _ in range(12)]
    texts = []
    for base in bases:
        for _ in range(12):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                words[rng.randrange(len(words))] = f"x{rng.randrange(99)}"
            texts.append(" ".join(words))
    texts += [None, None, "", "...", "one", "One!", "long " * 30_000]
    rows = [(i, t, "made up", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, item string, cell long")
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates(docs).collect()}
    sets = [shingle_set(t) for t in texts]
    linked = [[j for j in range(len(texts)) if j != i and sets[i] and sets[j]
               and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(texts))]
    smallest = list(range(len(texts)))
    for _ in texts:
        smallest = [min([smallest[i], *(smallest[j] for j in linked[i])]) for i in range(len(texts))]
    assert got == {i: (smallest[i], len(linked[i])) for i in range(len(texts))}
    kept = one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(smallest)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
