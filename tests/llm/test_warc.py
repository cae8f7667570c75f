"""Archives round-trip, and the merged index is complete and in order."""

from __future__ import annotations

import base64
import hashlib
import random

from placestats.llm import warc
from pyspark.sql import functions as F

PAGES = [
    (1, "http://b.a.org/x?q=1#f", "<p>é\r\n\r\nWARC/1.1\r\n</p>"), (2, "http://b.a.org/x?q=1", None), (3, None, ""), (4, "http://a.org/\r\nX: y", "same"),
    (5, "http://z.com", "same"), (6, "http://a.org/", "same"), (7, "http://a.org/", "\n" * 9000), (None, "http://n.org/", "none"),
    (8, "http://a.org/8", "ends in a break\r\n"), (9, "http://a.org/9", "\r\n\r\n"), (10, "http://a.org/10", "\r\n\r"), (11, "http://a.org/11", "long\r\n\r\n" * 900_000),
]


def test_archive_and_index(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "RECORDS_PER_FILE", 2)
    df = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 AS id", "2 AS digest").repartition(3)
    rows = warc.archive(df, f"{scratch}/warc").collect()
    got = {r.page_id: r for r in rows}
    first = {"": 3, "same": 6}
    for i, url, html in PAGES:
        payload = (html or "").encode()
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        other = first.get(html or "", i)
        assert (r.record_type, r.refers_to) == (("response", None) if other == i else ("revisit", other))
        assert r.url == (url and url.replace("\r\n", ""))
    assert [warc.sort_key(r.asDict()) for r in rows] == sorted(warc.sort_key(r.asDict()) for r in rows)
    assert got[1].url_key == "org,a,b)/x?q=1"
    assert len({r.archive for r in rows}) > 3
    assert warc.archive(df.limit(0), f"{scratch}/none").collect() == []


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(2)
    for n in range(9):
        runs = [sorted(({"url_key": rng.choice("abc"), "captured_at": "", "page_id": rng.randrange(50)} for _ in range(rng.randrange(12))), key=warc.sort_key) for _ in range(n)]
        got = [warc.sort_key(r) for r in warc.merge_runs([iter(r) for r in runs])]
        assert got == sorted(warc.sort_key(r) for run in runs for r in run)


def test_digest_is_base32_sha1(spark):
    got = spark.range(1).select(warc.digest(F.lit("abc"))).first()[0]
    assert got == base64.b32encode(hashlib.sha1(b"abc").digest()).decode()
