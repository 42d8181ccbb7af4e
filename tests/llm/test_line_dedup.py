import random
import time

from orderlake.llm.line_dedup import delete_repeated_passages, without_repeated_passages


def brute_force(texts, min_words):
    """Lines left of each text: those of no repeated passage, and those of a passage's first copy."""
    lines = [[(i, x.strip()) for i, x in enumerate(t.split("\n")) if x.strip()] for t in texts]
    runs = {}
    for d, doc in enumerate(lines):
        for s in range(len(doc)):
            for e in range(s + 1, len(doc) + 1):
                run = tuple(x for _, x in doc[s:e])
                words = [len(x.split()) for x in run]
                if sum(words) >= min_words > sum(words) - max(words[0], words[-1]):
                    runs.setdefault(run, []).append({(d, i) for i, _ in doc[s:e]})
    first = set().union(*(copies[0] for copies in runs.values() if len(copies) > 1))
    deleted = set().union(*(places for copies in runs.values() for places in copies[1:])) - first
    return ["\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in deleted) for d, t in enumerate(texts)]


def test_equals_brute_force(spark):
    rng = random.Random(8)
    lines = [" ".join(f"w{k}-{i}" for i in range(rng.choice([1, 2, 3, 7]))) for k in range(12)] + ["", "  "]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 14))) for _ in range(60)]
    texts += [texts[3], texts[4] + "\n" + texts[5]]
    docs = spark.createDataFrame([(i, t, 5, "made up") for i, t in enumerate(texts)],
                                 "doc_id long, text string, place int, deleted string")
    got = delete_repeated_passages(docs, min_words=9)
    assert got.columns == [*docs.columns, "deleted_lines"]
    assert [r["text"] for r in got.orderBy("doc_id").collect()] == brute_force(texts, 9)


def test_the_first_of_overlapping_copies_stays_whole(spark):
    line = " ".join(f"w{i}" for i in range(10))
    docs = spark.createDataFrame([(1, "\n".join([line] * 6)), (2, "\n".join([line] * 5))], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in delete_repeated_passages(docs).collect()}
    assert got == {1: "\n".join([line] * 5), 2: ""}


def test_a_column_of_that_name_is_kept_or_replaced(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, passage, "a"), (2, passage + "\nx", "b")], "doc_id long, text string, deleted_lines string")
    assert {tuple(r) for r in without_repeated_passages(docs).collect()} == {(1, passage, "a"), (2, "x", "b")}
    assert {tuple(r) for r in delete_repeated_passages(docs).collect()} == {(1, passage, 0), (2, "x", 1)}


def test_a_very_long_text(spark):
    text = "\n".join(f"line {i} " + " ".join("abc" for _ in range(9)) for i in range(3_000))
    docs = spark.createDataFrame([(1, text), (2, "x\n" + text), (3, text[:9_000])], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in delete_repeated_passages(docs).collect()}
    assert got[1] == text and got[2] == "x" and got[3] == text[:9_000].split("\n")[-1]


def test_odd_texts(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(1, passage), (2, "own words\n" + passage + " \nmore"), (3, passage), (4, None), (5, ""), (6, "short"), (7, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in without_repeated_passages(docs).collect()}
    assert got == {1: passage, 2: "own words\nmore", 4: None, 5: "", 6: "short", 7: "short"}
    assert delete_repeated_passages(docs.limit(0)).count() == 0


def test_a_text_of_many_lines_is_cut_in_one_go(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    lines = [f"line {i}" for i in range(60_000)]
    docs = spark.createDataFrame([(1, passage), (2, "\n".join([*lines, passage, "end"]))], "doc_id long, text string")
    start = time.monotonic()
    got = {r["doc_id"]: r["text"] for r in delete_repeated_passages(docs).collect()}
    assert got == {1: passage, 2: "\n".join([*lines, "end"])}
    assert time.monotonic() - start < 60  # splitting the text again for every line takes minutes
