"""Byte-level BPE: texts to token ids and back, by SQL in every partition.

A pattern splits texts into words.  The words that a worker has not met yet are
rows of a DuckDB table, one per token and position, that start as single bytes.
A recursive query joins neighbouring tokens with the table of merges and
contracts each word's leftmost pair of the lowest rank, until no pair is left.
Long words are first cut between bytes that no token holds side by side, as no
merge can cross such a place.

Decoding joins ids with the vocabulary and aggregates their bytes in order.

The vocabulary is a rank file: a line per token with its bytes in base64 and its
rank, which is its id too.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import methodcaller

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from orderlake.llm.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
SLICE_BYTES = 2 * 1024 * 1024  # texts or ids handled at once, unless a single row has more
QUERY_BYTES = 1024 * 1024      # bytes of words in one query
LONG_WORD = 128                # bytes from which a word is cut where it can be
LONG_TEXT = 1_000_000          # characters from which a text's words are not listed at once
KNOWN_WORDS = 1_000_000        # words that a worker remembers before it starts anew
SQL_MEMORY = "256MB"           # beyond it DuckDB uses the disk

# Every row is a token with the one after it.  In each step a word's lowest pair,
# by rank and then by place, becomes one token: its left row goes, and its right
# row moves to its place.  ``low`` holds the rank, then both places.
MERGE = """
WITH RECURSIVE step(done, word, pos, token, next_pos, next) AS (
  SELECT false, word, pos, token, next_pos, next FROM letters
  UNION ALL
  (WITH pairs AS (
     SELECT s.*, (m.rank::BIGINT << 32) + (s.pos << 8) + s.next_pos AS pair
     FROM step s LEFT JOIN merges m ON m.first = s.token AND m.second = s.next WHERE NOT s.done),
   lows AS (SELECT word, min(pair) AS low FROM pairs GROUP BY word)
   SELECT low IS NULL, p.word,
          CASE WHEN p.pos = low & 255 THEN ((low >> 8) & 255)::INTEGER ELSE p.pos END,
          CASE WHEN p.pos = low & 255 THEN (low >> 32)::INTEGER ELSE p.token END,
          p.next_pos,
          CASE WHEN p.next_pos = (low >> 8) & 255 THEN (low >> 32)::INTEGER ELSE p.next END
   FROM pairs p JOIN lows l ON l.word = p.word
   WHERE low IS NULL OR pair IS DISTINCT FROM low))
SELECT word, list(token ORDER BY pos) AS ids FROM step WHERE done GROUP BY word ORDER BY word
"""

# The same for long words, which may repeat a pair very often.  All places of the
# lowest pair are contracted at once, every second one where they overlap, unless
# its token may take part in a merge of an even lower rank (``single``).
MERGE_LONG = """
WITH RECURSIVE step(done, word, pos, token) AS (
  SELECT false, word, pos, token FROM letters
  UNION ALL
  SELECT low IS NULL, word, pos,
         CASE WHEN pair >> 32 = low >> 32 AND (CASE WHEN (low >> 31) & 1 = 1 THEN pair = low ELSE run % 2 = 0 END)
              THEN (pair >> 32)::INTEGER ELSE token END
  FROM (
    SELECT *, pos - 1 - coalesce(max(CASE WHEN pair >> 32 IS DISTINCT FROM low >> 32 THEN pos END)
                                 OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
    FROM (
      SELECT *, min(pair) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS low
      FROM (
        SELECT t.word, t.pos, t.token, (m.rank::BIGINT << 32) + (m.single::BIGINT << 31) + t.pos AS pair
        FROM (SELECT word, token, lead(token) OVER w AS next, row_number() OVER w AS pos
              FROM step WHERE NOT done WINDOW w AS (PARTITION BY word ORDER BY pos)) t
        LEFT JOIN merges m ON m.first = t.token AND m.second = t.next)
      WINDOW w AS (PARTITION BY word ORDER BY pos))
    WINDOW w AS (PARTITION BY word ORDER BY pos))
  WHERE low IS NULL OR CASE WHEN (low >> 31) & 1 = 1 THEN pos <> (low & 2147483647) + 1 ELSE run % 2 = 0 END)
SELECT word, list(token ORDER BY pos) AS ids FROM step WHERE done GROUP BY word ORDER BY word
"""

SPELL = """
SELECT text, string_agg(hex, '' ORDER BY pos) AS hex, count(hex) AS known
FROM tokens LEFT JOIN vocabulary USING (token) GROUP BY text
"""


class _Numbers(dict):
    """Gives every new key the next number, and lists new keys in ``new``."""

    def __init__(self):
        super().__init__()
        self.new = []

    def __missing__(self, key) -> int:
        value = self[key] = len(self)
        self.new.append(key)
        return value


class _Tables:
    """A DuckDB connection whose tables are filled from columns."""

    def __init__(self):
        self.sql = duckdb.connect(config={"threads": 1, "memory_limit": SQL_MEMORY})

    def fill(self, name: str, **columns) -> None:
        self.sql.register("given", pa.table(columns))
        self.sql.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.sql.unregister("given")

    def rows(self, query: str) -> pa.Table:
        return self.sql.sql(query).to_arrow_table()


def _places(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of some runs of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _vocabulary(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(t): int(i) for t, i in map(bytes.split, ranks.splitlines())}


class Encoder:
    """Turns texts into the ids of a rank file's tokens."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        self.ids = _vocabulary(ranks)
        self.pattern = regex.compile(pattern)
        self.bytes = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int32)
        merges, single = [], set()
        self.joint = np.zeros(65536, dtype=bool)  # pairs of bytes that some token holds side by side
        for token, rank in self.ids.items():
            for i in range(1, len(token)):
                self.joint[token[i - 1] * 256 + token[i]] = True
                parts = self.ids.get(token[:i]), self.ids.get(token[i:])
                if None not in parts:
                    merges.append((*parts, rank))
                    single.update(p for p in parts if p > rank)
        first, second, rank = np.array(merges, dtype=np.int32).reshape(-1, 3).T
        self.tables = _Tables()
        self.tables.fill("merges", first=first, second=second, rank=rank, single=np.isin(rank, list(single)))
        self._forget()

    def _forget(self) -> None:
        """Start without known words; later, ``flat`` holds the ids of all, ``size`` how many each has."""
        self.known = _Numbers()
        self.flat, self.size = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)

    def _pieces(self, word: bytes) -> list[bytes]:
        """A long word cut where no merge can cross."""
        if len(word) < LONG_WORD:
            return [word]
        codes = np.frombuffer(word, dtype=np.uint8).astype(np.int64)
        cuts = [0, *(np.flatnonzero(~self.joint[codes[:-1] * 256 + codes[1:]]) + 1).tolist(), len(word)]
        return [word[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def _merged(self, words: list[bytes], query: str) -> list[np.ndarray]:
        """The ids of every word, by a recursive query over blocks of words."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        block = np.cumsum(sizes) // QUERY_BYTES
        out = []
        for part in np.split(np.arange(len(words)), np.flatnonzero(np.diff(block)) + 1) if words else []:
            size = sizes[part]
            token = self.bytes[np.frombuffer(b"".join(words[part[0]:part[-1] + 1]), dtype=np.uint8)]
            pos = _places(size).astype(np.int32)
            after = np.append(token[1:], np.int32(-1))
            after[np.cumsum(size) - 1] = -1  # nothing follows a word's last token
            self.tables.fill("letters", word=np.repeat(np.arange(len(part), dtype=np.int32), size), pos=pos,
                             token=token, next_pos=pos + np.int32(1), next=after)
            found = self.tables.rows(query)["ids"].combine_chunks()
            values, ends = found.values.to_numpy(), found.offsets.to_numpy().tolist()
            out += [values[a:b] for a, b in zip(ends, ends[1:], strict=False)]
        return out

    def _ids_of(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of distinct words."""
        pieces = _Numbers()
        parts = [[pieces[w]] if w in self.ids else [pieces[p] for p in self._pieces(w)] for w in words]
        found: dict[bytes, np.ndarray] = {p: np.array([self.ids[p]], dtype=np.int32) for p in pieces if p in self.ids}
        for query, chosen in ((MERGE, [p for p in pieces if p not in found and len(p) < LONG_WORD]),
                              (MERGE_LONG, [p for p in pieces if p not in found and len(p) >= LONG_WORD])):
            found.update(zip(chosen, self._merged(chosen, query), strict=True))
        ids = [found[p] for p in pieces]
        return [ids[p[0]] if len(p) == 1 else np.concatenate([ids[i] for i in p]) for p in parts]

    def _words(self, text: bytes | None) -> np.ndarray:
        """The numbers of a text's words in order."""
        chars = (text or b"").decode("utf-8", "surrogateescape")
        words = (self.pattern.findall(chars) if len(chars) < LONG_TEXT
                 else map(methodcaller("group"), self.pattern.finditer(chars)))
        return np.fromiter(map(self.known.__getitem__, words), dtype=np.int32)

    def encode(self, texts: list[bytes | None]) -> pa.Array:
        """The ids of every text, as an Arrow list array; null texts have none."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        words = [self._words(t) for t in texts]
        ids = self._ids_of([w.encode("utf-8", "surrogateescape") for w in self.known.new])
        self.known.new.clear()
        self.size = np.append(self.size, np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)))
        self.flat = np.concatenate([self.flat, *ids])
        start = np.cumsum(self.size) - self.size
        word = np.concatenate([*words, np.zeros(0, dtype=np.int32)])
        size = self.size[word]
        place = np.repeat(start[word], size) + _places(size)
        ends = np.cumsum([0, *(self.size[w].sum() for w in words)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(self.flat[place], pa.int32()))


class Decoder:
    """Turns ids of a rank file's tokens back into bytes."""

    def __init__(self, ranks: bytes):
        ids = _vocabulary(ranks)
        self.tables = _Tables()
        self.tables.fill("vocabulary", token=np.array(list(ids.values()), dtype=np.int32), hex=[t.hex() for t in ids])

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes of every sequence of ids."""
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        self.tables.fill("tokens", text=np.repeat(np.arange(len(ids)), sizes), pos=np.arange(sizes.sum()),
                         token=np.concatenate([*ids, np.zeros(0, np.int32)]))
        out, found = [b""] * len(ids), self.tables.rows(SPELL)
        if (found["known"].to_numpy() != sizes[found["text"].to_numpy()]).any():
            raise ValueError("token ids that the vocabulary does not have")
        for text, spelled in zip(found["text"].to_pylist(), found["hex"].to_pylist(), strict=True):
            out[text] = bytes.fromhex(spelled)
        return out


@lru_cache(maxsize=1)
def _encoder(ranks: bytes, pattern: str) -> Encoder:
    """One encoder per worker: later tasks find its tables again."""
    return Encoder(ranks, pattern)


@lru_cache(maxsize=1)
def _decoder(ranks: bytes) -> Decoder:
    return Decoder(ranks)


def rank_file(path: str | None = None) -> bytes:
    """The contents of a rank file; by default ``RANKS`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``SLICE_BYTES`` of texts or ids."""
    for batch in filter(len, batches):
        per_row = max(1, batch.nbytes // batch.num_rows)
        rows = max(1, SLICE_BYTES // per_row)
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def encode(docs: DataFrame, ranks: bytes, pattern: str = PATTERN) -> DataFrame:
    """``doc_id, ids``: every text's token ids, without special tokens.

    Null and empty texts have no ids.  Bytes that are not UTF-8 are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, pattern)
        for part in _slices(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), encoder.encode(part.column(1).to_pylist())], names=["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """All columns of ``encoded`` with ``ids`` array<int>, and the ``decoded`` bytes.

    Null and empty lists give no bytes; an id without a token is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    names = encoded.columns
    at = names.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(shared.value)
        for part in _slices(batches):
            ids = [np.zeros(0, np.int32) if x.as_py() is None else x.values.to_numpy(zero_copy_only=False) for x in part.column(at)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoder.decode(ids), pa.binary())],
                                             names=[*names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))


def token_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of what they decode to."""
    ranks = rank_file()
    both = decode(encode(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
