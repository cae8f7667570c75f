"""WARC archives of pages, and a merged index of their captures.

Pages are written as gzip-compressed WARC files by Spark's text writer, whose
line separator is the one that ends a WARC record.  Of captures with equal
payloads one is stored whole; the others are revisits that refer to it.

Archives are read back as a stream of text, so their size and that of their
pages only matter one page at a time.  Each gives a run: its captures sorted by
URL key and time.  Runs lie in the shared folder.  Each range of the key space takes its piece
of every run and merges them with a loser tree, so the result is one globally
ordered capture history and no task holds more than its range.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placestats.llm.batches import quoted, store

RECORD_END = "\r\n\r\n"
RECORDS_PER_FILE = 20_000
ROWS_AT_ONCE = 10_000
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = (
    "url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string"
)
ORDER = ["url_key", "captured_at", "page_id"]


def digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1: each five hexadecimal digits make four letters."""
    five = "cast(conv(substr(h, 5 * (i div 4) + 1, 5), 16, 10) as int)"
    letter = f"substr('{BASE32}', 1 + (shiftright({five}, 5 * (3 - i % 4)) & 31), 1)"
    spell = F.expr(f"h -> array_join(transform(sequence(0, 31), i -> {letter}), '')")
    return F.get(F.call_function("transform", F.array(F.sha1(payload.cast("binary"))), spell), F.lit(0))


def write(df: DataFrame, folder: str, page_id: Column, url: Column, payload: Column, captured_at: Column) -> None:
    """Write one record for each row; a null payload is empty.

    Of equal payloads the one with the largest page id is the response and
    the others revisit it; repeated rows of that id are all responses.  Line
    breaks are taken out of URLs, which stand in a header line.
    """
    rows = df.select(
        page_id.cast("long").alias("id"),
        F.regexp_replace(url.cast("string"), r"[\r\n]+", "").alias("url"),
        F.coalesce(payload.cast("string"), F.lit("")).alias("payload"),
        F.coalesce(F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("1970-01-01T00:00:00Z")).alias("time"),
    ).withColumn("digest", digest(F.col("payload")))
    copies = rows.groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(copies, "digest", "left")
    again = F.coalesce(F.col("id") != F.col("first"), F.lit(False))
    size = F.octet_length("payload").cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), size, F.lit("\r\n\r\n"))
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Date: "), F.col("time")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        F.when(again, F.lit(f"WARC-Profile: {REVISIT}")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.when(again, 0).otherwise(F.octet_length("payload"))).cast("string")),
        F.lit("\r\n"),
    )
    record = F.concat(head, http, F.when(again, "").otherwise(F.col("payload")))
    options = {"lineSep": RECORD_END, "compression": "gzip", "maxRecordsPerFile": RECORDS_PER_FILE}
    rows.select(record).write.options(**options).text(folder)


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive, which comes cut at every
    blank line; blocks may have blank lines too."""
    blank = RECORD_END.encode()
    head = next(pieces, None)
    while head:
        version, *lines = head.split(b"\r\n")
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        headers = {name.decode().lower(): value.strip().decode() for name, _, value in (line.partition(b":") for line in lines)}
        size, parts = int(headers["content-length"]), [next(pieces, b"")]
        have = len(parts[0])
        while have < size:
            parts += [blank, next(pieces)]
            have += len(blank) + len(parts[-1])
        block = b"".join(parts)
        yield headers, block[:size]
        # A block that ends in a line break is cut one break too early.
        head = block[size + len(blank) :] or next(pieces, None)


def url_key(url: str) -> str:
    """Host labels from the last to the first, then path and query, in lower case."""
    rest = url.partition("://")[2].lower()
    host = rest.replace("?", "/").replace("#", "/").partition("/")[0]
    return ",".join(reversed(host.split("."))) + ")" + rest[len(host) :].partition("#")[0]


def capture(headers: dict[str, str], block: bytes, archive: str) -> dict:
    """An index row; size and digest are taken from a stored payload itself."""
    http, _, payload = block.partition(b"\r\n\r\n")
    page, refers_to = (int(x[10:-1]) if len(x := headers.get(name, "")) > 11 else None for name in ("warc-record-id", "warc-refers-to"))
    whole = headers["warc-type"] == "response"
    size = len(payload) if whole else int(http.rpartition(b":")[2])
    sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode() if whole else headers["warc-payload-digest"][5:]
    url = headers.get("warc-target-uri", "")
    return {
        "url_key": url_key(url), "captured_at": headers["warc-date"], "page_id": page, "url": url or None,
        "record_type": headers["warc-type"], "refers_to": refers_to, "payload_bytes": size, "payload_digest": sha1, "archive": archive,
    }


def sort_key(row: dict) -> tuple:
    return row["url_key"], row["captured_at"], row["page_id"] is not None, row["page_id"] or 0


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of every archive, each archive's in order: INDEX and
    ``place``, the row's number in its run."""
    schema = T.StructType.fromDDL(INDEX + ", place long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for b in batches for line in zip(b.column("path").to_pylist(), b.column("value").cast(pa.binary()), strict=True))
        for path, some in groupby(lines, itemgetter(0)):
            rows = sorted((capture(h, block, path) for h, block in records(value.as_py() for _, value in some)), key=sort_key)
            for at in range(0, len(rows), ROWS_AT_ONCE):
                part = [r | {"place": at + i} for i, r in enumerate(rows[at : at + ROWS_AT_ONCE])]
                yield pa.RecordBatch.from_pylist(part, schema=arrow(schema))

    lines = spark.read.schema("value string").option("lineSep", RECORD_END).option("pathGlobFilter", "*.gz").text(folder)
    return lines.select(F.col("_metadata.file_path").alias("path"), "value").mapInArrow(run, schema)


def arrow(schema: T.StructType) -> pa.Schema:
    return pa.schema([(f.name, pa.int64() if f.dataType == T.LongType() else pa.string()) for f in schema])


def merge_runs(runs: list[Iterator[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a loser tree.

    Inner nodes keep the loser of their match, so after the winner's run
    moves on, only the matches on its own path are played again.
    """
    end = ((1,),)  # after every key, since those start with (0, ...)
    n = len(runs)
    heads: list[tuple] = []
    for r in runs:
        row = next(r, None)
        heads.append(end if row is None else ((0, *sort_key(row)), row))
    losers = [0] * n

    def play(node: int) -> int:
        """Winner below ``node``; leaves are numbered from n."""
        if node >= n:
            return node - n
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if heads[a][0] <= heads[b][0] else (b, a)
        return winner

    winner = play(1) if n > 1 else 0
    while n and heads[winner] is not end:
        yield heads[winner][1]
        row = next(runs[winner], None)
        heads[winner] = end if row is None else ((0, *sort_key(row)), row)
        node = (winner + n) // 2
        while node:
            if heads[losers[node]][0] < heads[winner][0]:
                winner, losers[node] = losers[node], winner
            node //= 2


def merge_index(runs: DataFrame) -> DataFrame:
    """INDEX of all runs in order of URL key, time and page id, as ranges.

    The page id is part of the range key, so a URL captured very often is
    spread over several ranges.
    """
    schema = T.StructType.fromDDL(INDEX)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: dict[str, list[dict]] = {}
        for b in batches:
            for row in b.to_pylist():
                pieces.setdefault(row["archive"], []).append(row)
        merged = merge_runs([iter(sorted(p, key=itemgetter("place"))) for p in pieces.values()])
        while some := list(islice(merged, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_pylist(some, schema=arrow(schema))

    return runs.repartitionByRange(*ORDER).mapInArrow(merge, schema)


def archive(df: DataFrame, folder: str, id_col: str = "page_id", url: str = "url", payload: str = "html", captured_at: Column | None = None) -> DataFrame:
    """Write ``df`` as archives under ``folder`` and return their merged index.

    Without ``captured_at`` every record has the same date, and captures of a
    URL are ordered by page id.
    """
    write(df, folder, F.col(quoted(id_col)), F.col(quoted(url)), F.col(quoted(payload)), F.lit(None).cast("timestamp") if captured_at is None else captured_at)
    return merge_index(store(read_runs(df.sparkSession, folder), "warc-runs"))
