"""Write pages to WARC archives, read them back and index them as capture histories.

* :func:`write_archives` writes gzip-compressed WARC 1.1 files with Spark's
  own text writer, one record per page.  Of pages with equal payloads one is
  stored as a response; the others are revisit records that refer to it.
* :func:`read_archives` parses the files record by record.
* :func:`merge_index` builds the index: the captures of each archive are a
  locally sorted run, ranges of the key go to tasks of their own, and every
  task merges its k runs with a loser tree.  The result is ordered by URL key
  and capture time over all partitions, so one URL's history lies together.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import itertools
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from orderlake.llm.tables import read_table
from orderlake.session import shared_root, shuffle_partitions

MIN_REVISIT_BYTES = 1_000   # smaller payloads are always stored
RECORDS_PER_FILE = 10_000
RECORD_END = "\r\n\r\n"
NO_DATE = "0000-01-01T00:00:00Z"   # stands for a null capture time; records need a date, and no timestamp has year 0

CAPTURE = T.StructType([
    T.StructField("url_key", T.StringType()), T.StructField("captured_at", T.StringType()),
    T.StructField("page_id", T.LongType()), T.StructField("payload_bytes", T.LongType()),
    T.StructField("payload_digest", T.StringType()), T.StructField("record_type", T.StringType()),
    T.StructField("refers_to", T.LongType()), T.StructField("archive", T.StringType())])


def write_archives(pages: DataFrame, folder: str, captured_at: Column) -> None:
    """Write ``pages(page_id, url, html)`` as WARC files to a new folder.

    Null html is an empty payload, a null url an empty target.  A null page id
    or capture time is read back as null.  Of equal payloads of at least
    ``MIN_REVISIT_BYTES`` bytes, the one with the largest page id is the
    response; if none has a page id, nothing can refer to them and all are
    stored.
    """
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"),
                        F.coalesce(F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(NO_DATE)).alias("date"))
    rows = rows.select("*", F.octet_length("html").alias("bytes"), F.sha1(F.col("html").cast("binary")).alias("sha1"))
    repeated = (rows.filter(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("sha1")
                .agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("copies"))
                .filter(F.col("copies") > 1).select("sha1", "kept"))
    rows = rows.join(repeated, "sha1", "left")
    revisit = F.col("kept").isNotNull() & ~F.col("kept").eqNullSafe(F.col("page_id"))
    # every record needs an id of its own
    record_id = F.coalesce(F.concat(F.lit("page:"), F.col("page_id").cast("string")), F.concat(F.lit("uuid:"), F.uuid()))
    response_head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                             F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, response_head).otherwise(F.concat(response_head, F.col("html")))
    one_line = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: <urn:"), record_id,
        F.lit(">\r\nWARC-Date: "), F.col("date"), F.lit("\r\nWARC-Target-URI: "), one_line,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("sha1"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: <urn:page:"), F.col("kept").cast("string"), F.lit(">"))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"), F.lit("\r\n\r\n"))
    (rows.withColumn("block", block).select(F.concat(head, F.col("block")))
     .write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def url_key(url: str) -> str:
    """Sort key of a URL: host labels reversed, then the rest; neighbours of a site lie together."""
    _, found, rest = url.partition("://")
    rest = rest if found else url
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    return ",".join(reversed(rest[:end].lower().split("."))) + ")" + rest[end:]


def _headers(stream: io.BufferedIOBase) -> dict[str, str] | None:
    """Header fields up to the empty line; None at the end of the file."""
    first = stream.readline()
    if not first:
        return None
    if not first.startswith(b"WARC/"):
        raise ValueError(f"a WARC record cannot begin with {first[:40]!r}")
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    if "content-length" not in fields:
        raise ValueError("WARC record without a content length")
    return fields


def _page(urn: str) -> int | None:
    """The page id in a record's id; None for a record of a page without one."""
    kind, _, name = urn.strip("<>").rpartition(":")
    return int(name) if kind == "urn:page" else None


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of one gzip-compressed WARC file, in order.

    Raises ``ValueError`` on a malformed or incomplete record.
    """
    with gzip.GzipFile(fileobj=io.BytesIO(archive)) as stream:
        while (fields := _headers(stream)) is not None:
            size = int(fields["content-length"])
            block = stream.read(size)
            if len(block) < size or stream.read(len(RECORD_END)) != RECORD_END.encode():
                raise ValueError(f"WARC record {fields.get('warc-record-id')} does not end after {size} bytes")
            yield fields, block


def _sort_key(capture: tuple) -> tuple:
    """URL key, time and page, nulls first as Spark sorts them."""
    key, time, page = capture[:3]
    return key, time is not None, time, page is not None, page


def captures(archive: bytes, name: str) -> list[tuple]:
    """The sorted run of one archive: a ``CAPTURE`` row per record.

    A stored payload is measured and hashed anew and must agree with its
    headers; a revisit has its payload's size and digest in its headers.
    """
    run = []
    for fields, block in records(archive):
        head, _, payload = block.partition(b"\r\n\r\n")
        size = int(head.rpartition(b":")[2])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        page = _page(fields["warc-record-id"])
        if fields["warc-type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
            raise ValueError(f"damaged record of page {page} in {name}")
        refers = _page(fields["warc-refers-to"]) if "warc-refers-to" in fields else None
        date = fields["warc-date"]
        run.append((url_key(fields["warc-target-uri"]), None if date == NO_DATE else date, page, size, digest,
                    fields["warc-type"], refers, name))
    return sorted(run, key=_sort_key)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of all archives in a folder, with the archive it is in."""
    schema = to_arrow_schema(CAPTURE)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                run = captures(content.as_py(), path.as_py().rpartition("/")[2])
                yield from _batches(run, schema)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(parse, CAPTURE)


def _batches(rows, schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(itertools.islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(v, type=f.type) for v, f in zip(zip(*part, strict=True), schema, strict=True)],
                                         schema=schema)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree, by their first three fields.

    Inner nodes keep the loser of their match, so each next row costs one
    comparison per level, on the path of the run that won last.
    """
    k = len(runs)
    at = [0] * k

    def beats(a: int, b: int) -> bool:
        if at[a] >= len(runs[a]) or at[b] >= len(runs[b]):
            return at[b] >= len(runs[b]) and (at[a] < len(runs[a]) or a < b)
        return (_sort_key(runs[a][at[a]]), a) < (_sort_key(runs[b][at[b]]), b)

    winners, losers = [0] * k + list(range(k)), [0] * k
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    for _ in range(sum(map(len, runs))):
        yield runs[best][at[best]]
        at[best] += 1
        node = (best + k) // 2
        while node > 0:
            if beats(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def merge_index(found: DataFrame) -> DataFrame:
    """Capture histories ordered by URL key, time and page over all partitions.

    A range of the whole sort key goes to each task, so many captures of one
    URL or host spread over several tasks.
    """
    schema = to_arrow_schema(CAPTURE)
    ranged = (found.repartitionByRange(shuffle_partitions(found.sparkSession), "url_key", "captured_at", "page_id")
              .sortWithinPartitions("archive", "url_key", "captured_at", "page_id"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        runs = [list(run) for _, run in itertools.groupby(rows, key=lambda c: c[-1])]
        if runs:
            yield from _batches(merge_runs(runs), schema)

    return ranged.mapInArrow(merge, CAPTURE)


def capture_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and return their capture histories, read back from the archives.

    The pages table has no capture times.  Ids are given in crawl order, so
    each page counts as captured one second after the page before it, and a page
    without an id has no capture time.
    """
    folder = f"{shared_root(spark)}/archives/{uuid.uuid4().hex}"
    write_archives(read_table(spark, tables_dir, "pages"), folder, F.timestamp_seconds("page_id"))
    return merge_index(read_archives(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive")
