"""The rule ledger against a plain count of each measure."""

from __future__ import annotations

import re
from collections import Counter

from placestats.llm import rules


def measure(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = list(zip(w, w[1:], w[2:], strict=False))
    n = Counter(runs)
    covered = {i + k for i, r in enumerate(runs) if n[r] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered), text.count("!"))


TEXTS = [
    None, "", " \n\t ", "one", "a b", "a b c a b c", "a b c a b c a", "x x x x x", "é# ü$ 😀 <b>\x0bq\x0cr\r\nq",
    "same line\nsame line\n\nsame line \n", " lead a b c d a b c trail ", " ".join("abcdefg"[i * i % 7] for i in range(3000)),
    " ".join(f"word{i}" for i in range(60)), " ".join(f"word{i}!!" for i in range(60)), "line here now\n" * 40,
]


def test_measures_and_policies(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(1, ""), (None, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'q' AS n_words", "1 AS w", "2 AS _m")
    got = rules.ledger(df)
    found = got.withColumn("ok", rules.passes("2")).withColumn("base", rules.passes("base")).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, *(r[m] for m in rules.MEASURES)) for r in found) == sorted(
        (i if i is not None else -1, *measure(t)) for i, t in rows
    )
    assert {r.doc_id for r in found if r.base} == {12, 13}
    assert {r.doc_id for r in found if r.ok} == {12}
    table = {r.rule: (r.failing, r.only_this) for r in rules.ablation(got, "2").collect()}
    assert table["exclamations"] == (1, 1)
    assert table["too_few_words"][0] == sum(measure(t)[0] < 50 for _, t in rows)
    assert rules.ledger(df.limit(0)).collect() == []
