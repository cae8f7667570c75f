"""Token ids equal those of the tokenizer's own library and decode exactly."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from placestats.llm import subwords


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_same_ids_as_the_library(path):
    rng = random.Random(4)
    parts = ["th", "er", "tion", "ß", "é", " ", "  ", "\n", "\t", "A", "ING", "!!", "1", "23", "中文", "😀", "aaa", "lich", "ment", "ó", "'", "·", "\x00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(4000)]
    texts += ["", " ", "a", "hello world, hello worlds", "x" * 300, "=" * 50]
    want = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts, num_threads=1)
    got = subwords.Encoder(subwords.load(path)).encode(texts)
    assert got == want


def test_round_trip_of_odd_rows(spark, path):
    texts = [None, "", " two  spaces ", "line\n\nbreak\r\n", "same", "same", "long " * 3000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").selectExpr("*", "1 AS Tokens", "2 AS decoded")
    vocabulary = subwords.load(path)
    got = subwords.decode(subwords.encode(df, vocabulary), vocabulary).orderBy("doc_id").collect()
    assert [r.decoded for r in got] == [t or "" for t in texts]
    assert all(r.round_trip for r in got)
    assert got[0].tokens == got[1].tokens == []
    assert subwords.encode(df.limit(0), vocabulary).collect() == []
