"""Queries that return digests: over whole tables, equal to plain ones."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from placestats.llm import queries
from placestats.sources.tables import read_table
from tokenizers import Tokenizer


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_word_tokens_equal_the_library(spark, sf001):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r.doc_id: r.text or "" for r in read_table(spark, sf001, "documents").collect()}
    got = queries.word_tokens(spark, sf001).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(np.array(ids, "<u4").tobytes()), digest(decoded.encode()))


def test_infill_gives_texts_back(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, sf001, "documents").collect()}
    got = queries.infill_texts(spark, sf001).collect()
    assert {r.doc_id: r.restored_sha256 for r in got} == {i: digest(t.encode()) for i, t in texts.items()}


def test_embedding_codes_cover_all_vectors(spark, sf001):
    got = queries.embedding_codes(spark, sf001).collect()
    assert len(got) == read_table(spark, sf001, "embeddings").where("embedding IS NOT NULL").count()
    assert all(len(r.code) == 16 and r.label_error >= r.error for r in got)
    assert len({r.codebooks_sha256 for r in got}) == 1
