"""Language-model scores by deleted interpolation.

The probability of a word after another mixes three maximum-likelihood
estimates: how often it followed that word, how often it occurs at all, and
uniform.  The weights depend on how often the word before was seen, and
expectation-maximisation learns them on counts kept out of the estimates.

All words and pairs are counted, and no table of them is ever sent whole to
one place.  The corpus is cut into pieces, and each asks for the counts of its
distinct words and pairs, in the order of their hashes.  Every range of
hashes is added up by one task, which answers each piece in the same order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placestats.llm.batches import encode, quoted, slices, split_words, store, sums

#: Text in a piece; smaller ones take less memory but repeat more pairs.
PIECE_BYTES = 1 << 23
#: Tokens of the corpus for each range of hashes; bounds what a task adds up.
TOKENS_A_RANGE = 1 << 21
#: The end of a text is counted as the word '', which no text holds.
END = ""
#: What a piece is for: scores alone, learning the weights, the estimates.
SCORED, HELD, KEPT = range(3)
#: Contexts are grouped by their count, in steps of four times as many.
BUCKETS = 32
#: Steps of an estimate's logarithm when evidence on the weights is gathered.
STEPS, MOST_STEPS = 4, 1000


class Totals(NamedTuple):
    tokens: int
    words: int


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens per text, their codes and the distinct words' hashes, with A-Z
    lower-cased and an end, which has the last code, after every text."""
    offsets, words = split_words(texts, lower=True)
    codes, distinct = encode(words)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, [*distinct, END]), np.uint64, len(distinct) + 1)
    return np.diff(offsets) + 1, np.insert(codes.astype(np.int64), offsets[1:], len(distinct)), hashes


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers without their empty high bytes: first how many bytes each
    has, then all lowest bytes, all second ones and so on, to compress well."""
    numbers = numbers.astype(np.int64).view(np.uint64)
    used = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    return bytes([used]) + numbers.view(np.uint8).reshape(-1, 8)[:, :used].T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    low = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((low.shape[1], 8), np.uint8)
    out[:, : data[0]] = low.T
    return out.view(np.int64).ravel()


def cut(docs: DataFrame) -> DataFrame:
    """One row per piece: texts of one role as packed token codes."""
    piece_bytes = PIECE_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", piece_bytes):
            for role in (SCORED, HELD, KEPT):
                part = b.filter(pc.equal(b.column("role"), role))
                if part.num_rows:
                    sizes, codes, hashes = tokens(part.column("text"))
                    row = {"role": role, "ids": part.column("doc_id").to_pylist(), "n_tokens": len(codes)}
                    row |= {"sizes": pack(sizes), "codes": pack(codes), "words": hashes.tobytes()}
                    yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema({"role": pa.int32(), "ids": pa.list_(pa.int64()), "n_tokens": pa.int64()} | dict.fromkeys(["sizes", "codes", "words"], pa.binary()))
    fields = "role int, ids array<long>, n_tokens long, sizes binary, codes binary, words binary"
    return docs.mapInArrow(run, fields).withColumn("piece", F.monotonically_increasing_id())


class Piece:
    """Tokens of a piece and its distinct hashes in order: those of words are
    odd and those of pairs even.  ``word`` (by code) and ``pair`` (by token)
    are places among them; ``before`` is the code before each token."""

    def __init__(self, row: dict):
        self.codes, words = unpack(row["codes"]), np.frombuffer(row["words"], np.uint64)
        self.offsets = np.concatenate([[0], np.cumsum(unpack(row["sizes"]))])
        self.before = np.concatenate([[0], self.codes[:-1]])
        self.before[self.offsets[:-1]] = len(words) - 1  # a text starts after an end
        pairs = words[self.before] * np.uint64(0x9E3779B97F4A7C15) + words[self.codes]
        both = np.concatenate([words | np.uint64(1), pairs & ~np.uint64(1)])
        self.hashes, at = np.unique(both, return_inverse=True)
        self.word, self.pair = at[: len(words)], at[len(words) :]


def ask(pieces: DataFrame, bits: int) -> DataFrame:
    """The distinct hashes of every piece, one row per range, and how often
    each occurs in the piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                row = b.slice(i, 1).to_pylist()[0]
                p = Piece(row)
                n = np.bincount(p.word[p.codes], minlength=len(p.hashes)) + np.bincount(p.pair, minlength=len(p.hashes))
                part = (p.hashes >> np.uint64(63 - bits)) >> np.uint64(1)
                starts = np.flatnonzero(np.diff(part, prepend=part[:1] + np.uint64(1)))
                asked = [
                    {"part": int(part[s]), "piece": row["piece"], "role": row["role"], "hashes": pack(np.diff(h, prepend=np.uint64(0)).view(np.int64)), "n": pack(k)}
                    for s, h, k in zip(starts, np.split(p.hashes, starts[1:]), np.split(n, starts[1:]), strict=True)
                ]
                yield pa.RecordBatch.from_pylist(asked, schema)

    schema = pa.schema({"part": pa.int64(), "piece": pa.int64(), "role": pa.int32(), "hashes": pa.binary(), "n": pa.binary()})
    return pieces.select("piece", "role", "sizes", "codes", "words").mapInArrow(run, "part long, piece long, role int, hashes binary, n binary")


def answer(asked: pa.Table) -> pa.Table:
    """Counts over all texts to learn from for each piece that asked, and
    for those held out also the counts without them.  ``words`` is the number
    of distinct words of the range, given once."""
    rows = asked.to_pylist()
    hashes = [np.cumsum(unpack(r["hashes"]).view(np.uint64), dtype=np.uint64) for r in rows]
    ends = np.cumsum([len(h) for h in hashes])
    distinct, at = np.unique(np.concatenate(hashes), return_inverse=True)
    kept, seen = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
    places = np.split(at, ends[:-1])
    for r, place in zip(rows, places, strict=True):  # a piece asks once for each hash
        if r["role"] != SCORED:
            seen[place] += (n := unpack(r["n"]))
            kept[place] += n * (r["role"] == KEPT)
    words = int(((seen > 0) & (distinct % 2 == 1)).sum())
    out = [
        {"part": r["part"], "piece": r["piece"], "role": r["role"], "words": 0 if i else words, "seen": pack(seen[p]), "kept": pack(kept[p]) if r["role"] == HELD else None}
        for i, (r, p) in enumerate(zip(rows, places, strict=True))
    ]
    return pa.Table.from_pylist(out, pa.schema({"part": pa.int64(), "piece": pa.int64(), "role": pa.int32(), "words": pa.int64(), "seen": pa.binary(), "kept": pa.binary()}))


def estimates(pair: np.ndarray, context: np.ndarray, word: np.ndarray, totals: Totals) -> tuple[np.ndarray, np.ndarray, float]:
    """The three estimates for each token from the counts of its pair, the word
    before and itself.  After a word never seen, frequency alone counts."""
    alone = word / max(totals.tokens, 1)
    after = np.where(context > 0, pair / np.maximum(context, 1), alone)
    return after, alone, 1 / (totals.words + 1)


def bucket(context: np.ndarray) -> np.ndarray:
    return np.log2(context + 1).astype(np.int64) // 2


def counted(answers: pa.Table, column: str) -> np.ndarray:
    return np.concatenate([unpack(a) for a in answers.sort_by("part")[column].to_pylist()])


def learn_weights(pieces: DataFrame, answers: DataFrame, kept: Totals, rounds: int = 30) -> np.ndarray:
    """Weights of the three estimates for each bucket of contexts.

    Held-out tokens are counted by bucket and by the rounded logarithms of
    their estimates, so the evidence is small however large the corpus is.
    """

    def run(piece: pa.Table, answers: pa.Table) -> pa.Table:
        p, n = Piece(piece.to_pylist()[0]), counted(answers, "kept")
        word = n[p.word]
        context = word[p.before]
        after, alone, uniform = estimates(n[p.pair], context, word[p.codes], kept)
        with np.errstate(divide="ignore"):
            a, b = (np.maximum(np.rint(STEPS * np.log2(x / uniform)) + MOST_STEPS // 2, 0).astype(np.int64) for x in (after, alone))
        cell, n = np.unique((bucket(context) * MOST_STEPS + a) * MOST_STEPS + b, return_counts=True)
        return pa.table({"cell": cell, "n": n})

    held = [df.where(F.col("role") == HELD).groupBy("piece") for df in (pieces, answers)]
    got = held[0].cogroup(held[1]).applyInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cell, n = got["cell"].to_numpy(), got["n"].to_numpy()
    at, a, b = cell // MOST_STEPS**2, cell // MOST_STEPS % MOST_STEPS, cell % MOST_STEPS
    parts = np.stack([*(np.where(x > 0, 2.0 ** ((x - MOST_STEPS // 2) / STEPS), 0) for x in (a, b)), np.ones(len(n))])
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(rounds):
        share = weights[at].T * parts
        share *= n / share.sum(axis=0)
        found = np.stack([np.bincount(at, s, BUCKETS) for s in share], axis=1)
        # A bucket without held-out tokens keeps equal weights; the small count keeps all three above 0.
        weights = (found + 0.01) / (found + 0.01).sum(axis=1, keepdims=True)
    return weights


def score_pieces(pieces: DataFrame, answers: DataFrame, totals: Totals, weights: np.ndarray) -> DataFrame:
    def run(piece: pa.Table, answers: pa.Table) -> pa.Table:
        row = piece.to_pylist()[0]
        p, n = Piece(row), counted(answers, "seen")
        word = n[p.word]
        context = word[p.before]
        at = bucket(context)
        mixed = sum(weights[at, i] * part for i, part in enumerate(estimates(n[p.pair], context, word[p.codes], totals)))
        base = np.log10((word + 0.1) / (totals.tokens + 0.1 * (totals.words + 1)))
        return pa.table(
            {
                "doc_id": pa.array(row["ids"], pa.int64()),
                "held_out": np.full(len(row["ids"]), row["role"] == SCORED),
                "n_tokens": np.diff(p.offsets),
                "n_known": sums((word > 0).astype(np.int64)[p.codes], p.offsets),
                "train_tokens": np.full(len(row["ids"]), totals.tokens),
                "base_score": sums(base[p.codes], p.offsets),
                "score": sums(np.log10(mixed), p.offsets),
            }
        )

    fields = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return pieces.groupBy("piece").cogroup(answers.groupBy("piece")).applyInArrow(run, fields)


def score_texts(df: DataFrame, fold: Column, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text, learning from those whose ``fold`` is not 0.

    Texts of fold 1 are held out to learn the weights and then join the
    estimates.  Returns doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score (additive smoothing) and score, both log10 probabilities of the
    text with its end.  Null texts are empty, rows are kept as often as they
    occur, and a null fold counts as held out.  With nothing to learn from,
    every word is unseen.  Words and pairs are told apart by 63-bit hashes.
    """
    role = F.when(fold == 1, HELD).when(fold != 0, KEPT).otherwise(SCORED)
    docs = df.select(F.col(quoted(id_col)).cast("long").alias("doc_id"), F.col(quoted(text)).cast("string").alias("text"), role.alias("role"))
    pieces = store(cut(docs), "pieces")
    sizes = {r["role"]: r["n"] for r in pieces.groupBy("role").agg(F.sum("n_tokens").alias("n")).collect()}
    bits = max(0, math.ceil(math.log2(max(1, sum(sizes.values())) / TOKENS_A_RANGE)))
    fields = "part long, piece long, role int, words long, seen binary, kept binary"
    answers = store(ask(pieces, bits).groupBy("part").applyInArrow(answer, fields), "counts")
    words = answers.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    weights = learn_weights(pieces, answers, Totals(sizes.get(KEPT, 0), words))
    return score_pieces(pieces, answers, Totals(sizes.get(HELD, 0) + sizes.get(KEPT, 0), words), weights)
