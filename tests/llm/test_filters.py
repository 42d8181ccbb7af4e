"""Toxicity grades, benchmark passages and URL verdicts."""

import random

from pyspark.sql import functions as F

from orderlake.llm.decontamination import find_passages, without_passages
from orderlake.llm.tables import read_table
from orderlake.llm.toxicity import OrdinalModel, fit_toxicity, grade_toxicity, without_toxic
from orderlake.llm.url_filter import filter_urls


def test_toxicity_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = F.pmod("doc_id", F.lit(4)) == 0
    model = fit_toxicity(docs, labels.filter(~held_out))
    assert list(model.thresholds) == sorted(model.thresholds)
    got = grade_toxicity(docs, model).join(labels.filter(held_out).select("doc_id", F.col("toxic").alias("label")), "doc_id")
    n = {(r["label"], r["toxic"]): r["count"] for r in got.groupBy("label", "toxic").count().collect()}
    assert n[1, True] >= 0.8 * (n[1, True] + n.get((1, False), 0))
    assert n.get((0, True), 0) <= 0.01 * n[0, False]


def test_toxicity_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 0), (3, "fine words", 0), (3, "fine words", 0)],
                                 "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(3, 0), (2, None)], "doc_id long, toxic int")
    assert fit_toxicity(docs, labels) == OrdinalModel()
    assert without_toxic(docs, labels).count() == 4
    assert {r["grade"] for r in grade_toxicity(docs, OrdinalModel()).collect()} == {"clean"}


def test_passages_with_changed_words_are_found(spark):
    rng = random.Random(2)
    prose = lambda n: [rng.choice(["the", "of", "and", "to", *(f"w{k}" for k in range(200))]) for _ in range(n)]
    items = [prose(30) for _ in range(20)]
    docs, expected = [], set()
    for i in range(300):
        words = prose(rng.choice([0, 5, 40, 700]))
        if i % 3 == 0:
            item = i % 20
            copied = list(items[item])
            copied[9] = copied[20] = "other"
            words[len(words) // 2:len(words) // 2] = copied
            expected.add((i, item))
        docs.append((i, " ".join(words).capitalize() + ".", i))
    docs += [(900, None, 0), (901, "", 0)]
    df = spark.createDataFrame(docs, "doc_id long, text string, place int")
    benchmark = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (99, None), (98, "of the")],
                                      "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_passages(df, benchmark).collect()} == expected
    assert without_passages(df, benchmark).count() == len(docs) - len(expected)
    assert without_passages(df, benchmark.limit(0)).count() == len(docs)


def test_short_items_are_found_word_for_word(spark):
    items = ["Who wrote the Iliad?", "one two three four five six seven eight nine ten", "a b c d e f g h i j k", "of the"]
    filler = " ".join(f"w{k}" for k in range(254))
    docs = [f"{filler} who wrote: the ILIAD", "Who wrote the Odyssey? The Iliad", f"x {items[1]}. {filler}", items[2], "of the", "", None]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert sorted(tuple(r) for r in find_passages(df, benchmark).collect()) == [
        (0, 0, 1, 254, 257), (2, 1, 1, 1, 10), (3, 2, 1, 0, 10)]


def test_url_rules_and_learnt_templates(spark):
    rules = (("org/", "allow"), ("example.org/es/", "block"), ("spam.com/a/", "block"))
    urls = ["https://Example.ORG/es/1?q#f", "http://x.example.org/en/1", "http://badexample.org", "no scheme", None,
            "http://org/x", "see://a://b/c"]
    urls += [f"http://spam.com/a/{i}" for i in range(60)] + [f"http://spam.com/{i}/x" for i in range(3)]
    pages = spark.createDataFrame([(i, u, "made up") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in filter_urls(pages, rules).collect()}
    assert got[0] == ("example.org", "/es/1", "example.org/es/", "block")
    assert got[1] == ("x.example.org", "/en/1", "org/", "allow")
    assert got[2] == ("badexample.org", "", None, "allow")
    assert got[3][:3] == ("", "", None) == got[4][:3]
    assert got[5][2] == "org/" and got[6][:2] == ("a:", "//b/c")
    assert got[7][2:] == ("spam.com/a/", "block")
    assert got[len(urls) - 1][2:] == (None, "block")  # nearly all labelled URLs of the host are blocked
    assert len(got) == len(urls) and filter_urls(pages.limit(0)).count() == 0
