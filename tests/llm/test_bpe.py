"""Token ids equal those of the tiktoken library, and decode to the text."""

import base64
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from orderlake.llm import bpe

# made-up texts: odd white space, runs, scripts, control characters, long words
ODD = ["", " ", "\n\n  \t x", "a" * 5000, "=" * 999 + "a", "ab" * 700, "  " * 800, "It's we'll I'D don't", "naïve café ½ ⅷ ٣٤",
       "你好世界" * 90, "\x00\x01\x1c\x1d\x1e\x1f\x85\xa0 ᠎​.", "🙂👩‍👩‍👧 á", "<|endoftext|>", "the" * 900]


@pytest.fixture(scope="module")
def plain():
    ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, bpe.rank_file().splitlines())}
    return tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_the_library(spark, plain):
    draw = random.Random(4)
    letters = "aeiou tnrs  '.,0123456789\n\tABCß漢 \x1c"
    texts = ODD + ["".join(draw.choices(letters, k=draw.randrange(80))) for _ in range(400)]
    texts.append("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=30_000)))  # one very long word
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (10_000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    ranks = bpe.rank_file()
    got = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert len(got) == len(rows)
    for r in got:
        text = texts[r.doc_id] if r.doc_id < 10_000 else ""
        assert r.ids == plain.encode_ordinary(text), text[:60]
        assert bytes(r.decoded) == text.encode()


def test_small_queries_change_nothing(plain, monkeypatch):
    for name, value in {"QUERY_BYTES": 30, "KNOWN_WORDS": 5, "LONG_TEXT": 20}.items():
        monkeypatch.setattr(bpe, name, value)
    encoder = bpe.Encoder(bpe.rank_file())
    for texts in ([t.encode() for t in ODD[:9]], [None, b"one two onetwo"], []):
        ids = encoder.encode(texts)
        assert ids.to_pylist() == [plain.encode_ordinary((t or b"").decode()) for t in texts]
    bad = encoder.encode([b"\xff\xfe a\xc3"]).to_pylist()[0]
    assert plain.decode_bytes(bad) == b"\xff\xfe a\xc3"


def test_empty_tables_and_unknown_ids(spark):
    ranks = bpe.rank_file()
    none = bpe.encode(spark.createDataFrame([], "doc_id string, text string"), ranks)
    assert bpe.decode(none, ranks).count() == 0
    odd = spark.range(1).select(F.lit(1).alias("doc_id"), F.expr("array(999999)").alias("ids"))
    with pytest.raises(Exception, match="does not have"):
        bpe.decode(odd, ranks).collect()
