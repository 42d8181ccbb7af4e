"""WARC archives, chat texts and source mixtures."""

import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from orderlake.llm.chat import chat_digest, format_chats, formatted_text
from orderlake.llm.mixing import BLOCK_DOCS, mix_sources, schedule
from orderlake.llm.warc import merge_index, merge_runs, read_archives, records, write_archives


def test_loser_tree_merges_like_a_sort():
    rng = random.Random(1)
    for k in range(12):
        runs = [sorted((rng.randrange(9), rng.randrange(3), i, n) for i in range(rng.randrange(7))) for n in range(k)]
        merged = list(merge_runs(runs)) if runs else []
        assert [m[:3] for m in merged] == sorted(r[:3] for run in runs for r in run)


def test_archives_round_trip(spark, tmp_path):
    big = "<p>é\r\n\r\nWARC/1.1\r\n" + "x" * 1_000
    rows = [(1, "http://b.org/2", big), (2, "http://a.org/1\nX: y", big), (3, None, None), (4, "http://b.org/1", "small"),
            (5, "http://b.org/1", "small"), (6, "http://b.org/2", big)]
    pages = spark.createDataFrame([(*r, "made up") for r in rows], "page_id long, url string, html string, sha1 string")
    write_archives(pages, str(tmp_path / "archives"), F.timestamp_seconds("page_id"))
    index = merge_index(read_archives(spark, str(tmp_path / "archives"))).collect()
    keys = [(r["url_key"], r["captured_at"], r["page_id"]) for r in index]
    assert keys == sorted(keys)
    got = {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in index}
    for page, _, html in rows:
        payload = (html or "").encode()
        revisit = html == big and page != 6
        assert got[page] == (len(payload), hashlib.sha1(payload).hexdigest(),
                             "revisit" if revisit else "response", 6 if revisit else None)


def test_pages_without_an_id_are_archived_too(spark, tmp_path):
    big = "x" * 1_000
    rows = [(1, "http://a.org", "one"), (None, "http://a.org", "two"), (None, None, None), (None, "http://b.org", big),
            (4, "http://b.org", big), (5, "http://c.org", "last")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    write_archives(pages, str(tmp_path / "archives"), F.timestamp_seconds("page_id"))
    index = merge_index(read_archives(spark, str(tmp_path / "archives"))).collect()
    assert [(r["url_key"], r["page_id"], r["captured_at"] is None, r["payload_bytes"], r["refers_to"]) for r in index] == [
        (")", None, True, 0, None), ("org,a)", None, True, 3, None), ("org,a)", 1, False, 3, None),
        ("org,b)", None, True, 1_000, 4), ("org,b)", 4, False, 1_000, None), ("org,c)", 5, False, 4, None)]


def test_malformed_archives_are_refused():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    assert [block for _, block in records(gzip.compress(record * 2))] == [b"ok", b"ok"]
    # deliberately damaged for the test
    for damaged in (record + b"\r\n\r\n" + record, record + record[:-6], record + record[:30], record.replace(b": 2", b": 1")):
        with pytest.raises(ValueError):
            list(records(gzip.compress(damaged)))


def test_chats_come_back_unchanged(spark):
    # made-up turns whose texts look like marks of this and other templates
    texts = ["<|end|>", "\\<|turn|>\\", "<\\|text|>", "<", "|next|>", "", None, "\\### Assistant: </turn> ok", "é\n\nß"]
    rng = random.Random(6)
    turns = [(c, t, rng.choice(["user", "assistant", None, "a<|text|>"]), rng.choice(texts))
             for c in range(60) for t in range(rng.randrange(1, 9))]
    df = spark.createDataFrame(rng.sample(turns, len(turns)), "conv_id long, turn long, role string, text string")
    chats = format_chats(df)
    got = {r["conv_id"]: r for r in chat_digest(chats).collect()}
    for c in range(60):
        own = [(r or "", x or "") for k, _, r, x in turns if k == c]
        loss = "".join(x for r, x in own if r == "assistant")
        assert got[c]["n_turns"] == len(own)
        assert got[c]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in own).encode()).hexdigest()
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    merged = spark.createDataFrame([(1, 1, "user", "a"), (1, 2, "user", "b"), (1, 3, "bot", "c")], df.schema)
    assert format_chats(merged).select(formatted_text(F.col("pieces"))).first()[0] == (
        "<|turn|>user<|text|>a<|next|>b<|end|><|turn|>bot<|text|>c<|end|>")


def test_schedule_stays_within_a_block_of_every_share(spark):
    weights = spark.createDataFrame([("a", 0.5), ("b", 0.3), (None, 0.13), ("d", 0.07)], "source string, weight double")
    slots = schedule(weights, period=100).orderBy("slot").collect()
    assert [r["slot"] for r in slots] == list(range(100))
    for source, share in (("a", 0.5), ("b", 0.3), (None, 0.13), ("d", 0.07)):
        got = 0
        for slot, row in enumerate(slots, 1):
            got += row["source"] == source
            assert abs(got - share * slot) < 1


def test_shares_hold_over_a_long_sequence(spark):
    for weights in ([19.0] + [2.0] * 19, [4_600.0] + [19.08] * 5_000, [0.61, 0.2347, 0.1, 0.0553, 1e-9]):
        df = spark.createDataFrame(list(enumerate(weights)), "source long, weight double")
        rows = schedule(df, 60_000).orderBy("slot").collect()
        assert [r["slot"] for r in rows] == list(range(60_000))
        got = [0] * len(weights)
        for r in rows:
            assert r["block"] == got[r["source"]]
            got[r["source"]] += 1
            for source in (0, r["source"]):
                assert abs(got[source] - weights[source] / sum(weights) * (r["slot"] + 1)) < 2


def test_documents_follow_uneven_weights(spark):
    docs = spark.range(24_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "big").otherwise(
        F.concat(F.lit("s"), F.col("id") % 700)).alias("source"))
    weights = docs.select("source").distinct().withColumn("weight", F.when(F.col("source") == "big", 350.0).otherwise(1.0))
    got = [r["source"] for r in mix_sources(docs, weights).orderBy("mix_position").select("source").collect()]
    assert len(got) == 24_000
    first = got[:600 * BLOCK_DOCS]
    assert abs(first.count("big") / BLOCK_DOCS - 600 * 350 / (350 + len(set(got)) - 1)) < 2


def test_every_document_gets_one_place(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 5}", i) for i in range(3_000)] + [(9_000, None, 1), (9_001, None, 1)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, source string, slot int")
    got = mix_sources(docs).orderBy("mix_position").collect()
    assert len(got) == len(rows) + 1 == len({r["mix_position"] for r in got})
    assert {r["source"] for r in got[:12 * BLOCK_DOCS]} >= {"hot", "s0", "s1", "s2", "s3", "s4"}
    assert mix_sources(docs.limit(0)).count() == 0
