"""The automaton against edit distance, and the learned lexicon on invented texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from placestats.llm import queries, toxicity
from pyspark.sql import functions as F


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_edit_distance():
    rng = random.Random(6)

    def word(n):
        return "".join(rng.choice("abc") for _ in range(n))

    terms = sorted({word(rng.randrange(3, 8)) for _ in range(25)})
    matcher = toxicity.Matcher([toxicity.Term(t, False, 1.0, 1.0) for t in terms])
    for w in {word(rng.randrange(1, 9)) for _ in range(3000)}:
        near = [edits(w, t) for t in terms if w == t or len(t) >= toxicity.FUZZY_LENGTH]
        hit = matcher.match(w)
        assert (hit[1] if hit else 2) == min(2, *near)
        assert hit is None or edits(w, terms[hit[0]]) == hit[1]


def test_misspelled_stems():
    """The words are made up for the test, after a term that also occurs inflected."""
    rng = random.Random(2)
    plain = ["harbour", "window", "the", "a", "green", "walked", "seven", "paper", "under", "music"]
    toxic = [" ".join([*rng.choices(plain, k=20), f"idiot{end}"]) for end in ["", "", "s", "t"] * 25]
    clean = [" ".join(rng.choices(plain, k=20)) for _ in range(900)]
    lexicon = toxicity.learn(pa.array(toxic + clean), np.arange(1000) < 100)
    assert [(t.text, t.stem) for t in lexicon.terms] == [("idiot", True)]
    matcher = toxicity.Matcher(lexicon.terms)
    words = ["idiots", "idjot", "idot", "idiiot", "idoit", "iidots", "idjots", "idito", "idiom", "idiosyncratic", "idio", "patriot"]
    assert [w for w in words if matcher.match(w)] == words[:8]
    wrong = toxicity.scores(pa.array(["what an idoit", "two idjots here", "an idiosyncratic window"]), lexicon, matcher)
    assert (wrong >= queries.TOXIC_FROM).tolist() == [True, True, False]


def test_learned_lexicon(spark):
    """The insults are made up for the test."""
    rng = random.Random(1)
    plain = ["harbour", "window", "the", "a", "green", "walked", "seven", "paper", "under", "music"]

    def text(*extra):
        return " ".join(rng.sample([*rng.choices(plain, k=20), *extra], 20 + len(extra)))

    sample = [(text(rng.choice(["grobblehead", "snivelwart", f"plonk{rng.choice(plain)}"])), 1) for _ in range(200)]
    sample += [(text(), 0) for _ in range(1600)] + [(None, 0), ("", 0)]
    lexicon = toxicity.train(spark.createDataFrame(sample, "text string, label int").repartition(3))
    assert {t.text for t in lexicon.terms} == {"grobblehead", "snivelwart", "plonk"}
    cases = {
        "you are a Grobblehead!": True, "you groblehead": True, "a plonkish one": True, "green paper": False, "": False,
        'they were told "what a grobblehead" at the harbour': False, "she wrote that snivelwart is an insult": False,
        "music " * 5000 + "snivelwart": True,
    }
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*cases, None, None])], "doc_id long, text string").selectExpr("*", "1 AS Toxicity")
    got = [r.toxicity >= 0.3 for r in toxicity.score(df, lexicon).orderBy("doc_id").collect()]
    assert got == [*cases.values(), False, False]
    assert toxicity.score(df.limit(0), lexicon).collect() == []
    empty = toxicity.train(spark.createDataFrame([], "text string, label int"))
    assert not any(r.toxicity >= 0.3 for r in toxicity.score(df, empty).collect())


def test_recall_in_each_language(spark, data_root):
    """On labelled documents kept out of training."""
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = queries.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    share = {(r.lang, r.toxic): r.share for r in scored.groupBy("lang", "toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert {lang for lang, _ in share} == {"de", "en", "es", "fr"}
    assert all(x >= 0.9 if toxic else x <= 0.02 for (_, toxic), x in share.items()), share
