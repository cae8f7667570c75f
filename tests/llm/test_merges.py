"""Token ids and decoded texts equal those of the tokenizer's own library."""

from __future__ import annotations

import os
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from placestats.llm import merges
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def same(path: str, texts: list[str]) -> None:
    library = Tokenizer.from_file(path)
    got = merges.tokens_of(pa.array(texts), path)
    decoded = merges.text_of(got, path).to_pylist()
    for text, ids, back in zip(texts, got.to_pylist(), decoded, strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids == want, text[:80]
        assert back == library.decode(want, skip_special_tokens=False)


def test_mixed_texts(path):
    rng = random.Random(4)
    parts = ["th", "er", "tion", "ß", "é", "é", " ", "  ", "\n", "\t", " ", " ", "A", "ING", "!!", "1", "23", "中文", "😀", "aaa", "'s", "'LL", "'", "İ", "ΑΣ",
             "Σ", "\x00", "\x1c", "\x85", "<|endoftext|>", "<|END", "<", "|>", "ｆ", "ǅ"]
    same(path, ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(4000)] + ["", " ", "a"])


def test_every_character(path):
    chars = [chr(i) for i in range(sys.maxunicode + 1) if not 0xD800 <= i < 0xE000]
    same(path, ["a" + "a".join(chars[i : i + 1]) + "b" for i in range(0, 0x3000)])
    same(path, ["x" + " ".join(chars[i : i + 64]) for i in range(0x3000, 0x20000, 64)])


def test_long_text_without_spaces(path):
    rng = random.Random(9)
    english = "".join(rng.choice(["the", "and", "ing", "station", "q", "z", "house", "un", "able"]) for _ in range(8000))
    same(path, ["a" * 5001, "ab" * 3000, "abcab" * 999, "=" * 777, "-=" * 500, english, "".join(rng.choice("abcdefghij") for _ in range(20_000)), "中" * 700])


def test_seams_agree_with_merging_at_once(path):
    encoder, rng = merges.encoder(path), random.Random(1)
    rows = ["".join(rng.choice("etaoins") for _ in range(rng.randrange(65, 900))) for _ in range(300)]
    symbols = [encoder.inner[np.frombuffer(r.encode(), np.uint8)] for r in rows]
    at_once = encoder.merge(merges.Ragged.of(symbols))
    for i, ids in enumerate(encoder.merge_long(symbols)):
        assert ids.tolist() == at_once.row(i).tolist()


def test_odd_rows(spark, path):
    texts = [None, "", " two  spaces ", "line\n\nbreak\r\n", "same", "same", "long " * 3000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS Tokens", "2 AS decoded")
    got = merges.decode(merges.encode(df, path), path).orderBy("doc_id").collect()
    assert got[0].tokens == got[1].tokens == [] and got[0].decoded == got[1].decoded == ""
    assert got[2].decoded == "two</w> spaces</w>" and got[4].tokens == got[5].tokens and len(got[6].tokens) == 3000
    assert merges.encode(df.limit(0), path).collect() == []
