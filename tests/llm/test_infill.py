"""Cuts against a plain list of units, and the exact way back to the text."""

from __future__ import annotations

import hashlib
import random
import re

from placestats.llm import infill
from pyspark.sql import functions as F

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]")


def plain(doc_id, text: str) -> tuple:
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_equals_a_list_of_units(spark):
    rng = random.Random(2)
    parts = ["word", "Wörter", " ", "\n", "é", "中文", "😀", "12", "<", "S>", "<P", ">", "M", "a", "\r\n", "\x00", "é"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 60))) for _ in range(600)]
    texts += [None, "", "a", " ", "see <M> here", "x" * 70_000, "very long " * 40_000, "é" * 5000, "same text", "same text"]
    rows = [(None if i == 7 else i // 2 if i > 590 else i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS Units", "'x' AS _other").repartition(3)
    got = infill.transform(df).withColumn("back", infill.restored(F.col("infill"), F.col("form"))).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.units, r.form, r.prefix_chars, r.middle_chars, r.infill) == plain(r.doc_id, r.text or "")
        assert r.back == (r.text or "") and r._other == "x"
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infill.transform(df.limit(0)).collect() == []


def test_every_rank_of_a_text_is_found():
    text = "one two, três 中 4! " * 40
    index, units = infill.SkipList(text.encode()), UNIT.findall(text)
    for rank in range(len(units) + 1):
        before = "".join(units[:rank])
        assert index.find(rank) == (len(before.encode()), len(before))
