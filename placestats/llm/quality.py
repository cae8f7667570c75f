"""Quality classifier: ordinal cumulative-link regression on graded ratings.

A text's latent quality is the mean weight of its hashed features.  One set
of weights serves every grade, and ordered thresholds cut the latent scale:
``P(grade <= k) = sigmoid(threshold[k] - quality)``.  That yields an expected
grade and the probability of reaching any grade, which is what selection
uses.

Features of a text are its words, the shapes of its words (``Xx,``, ``X!``),
and whether each run of three words occurred earlier in the text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from placestats.llm.batches import add_columns, encode, in_one_task, split_words, sums

FEATURES = 1 << 16
NEW_RUN, SEEN_RUN = 0, 1
_SHAPE = bytes(
    ord("X") if chr(i).isupper() and i < 128 else ord("x") if i >= 128 or chr(i).isalpha() else ord("0") if chr(i).isdigit() else i
    for i in range(256)
)
_REPEAT = re.compile(rb"(.)\1+", re.DOTALL)


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def tail(self, quality: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ...; one column per threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - quality[:, None], -60, 60)))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and hashed features; three features for each word."""
    offsets, words = split_words(texts)
    codes, distinct = encode(words)
    word = np.fromiter((2 + zlib.crc32(w.lower()) % (FEATURES - 2) for w in distinct), np.int32, len(distinct))
    shape = np.fromiter(
        (2 + zlib.crc32(_REPEAT.sub(rb"\1", w.translate(_SHAPE)), 7) % (FEATURES - 2) for w in distinct), np.int32, len(distinct)
    )
    out = np.full((len(codes), 3), NEW_RUN, np.int32)
    if len(codes):
        out[:, 0], out[:, 1] = word[codes], shape[codes]
        c = codes.astype(np.uint64) + np.uint64(1)
        text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)).astype(np.uint64)
        a, b, d, e = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93))
        run = (((c[:-2] * a) ^ (c[1:-1] * b)) * d + c[2:]) * e ^ (text_of[:-2] * b) * a if len(c) > 2 else c[:0]
        whole = text_of[:-2] == text_of[2:] if len(c) > 2 else np.zeros(0, bool)
        seen = np.ones(len(run), bool)
        seen[np.unique(run, return_index=True)[1]] = False
        out[: len(run), 2][seen & whole] = SEEN_RUN
    return offsets * 3, out.ravel()


def fit(texts: pa.Array, grades: np.ndarray, steps: int = 150, rate: float = 0.5, decay: float = 1e-6) -> OrdinalModel:
    """Maximum likelihood by Adam over the whole sample.

    ``grades`` are integers from 0.  A grade that no row has leaves its
    threshold next to its neighbour's.
    """
    top = max(1, int(grades.max(initial=1)))
    offsets, feats = features(texts)
    text_of = np.repeat(np.arange(len(grades)), np.diff(offsets))
    cells, n = np.unique(text_of * FEATURES + feats, return_counts=True)
    row, col = cells // FEATURES, cells % FEATURES
    x = n / np.maximum(np.diff(offsets), 1)[row]
    # Parameters: weights, first threshold, then logs of the gaps between thresholds.
    p = np.zeros(FEATURES + top)
    m, v = np.zeros_like(p), np.zeros_like(p)
    rows = np.arange(len(grades))
    for t in range(1, steps + 1):
        q = np.bincount(row, x * p[col], minlength=len(grades))
        gaps = np.exp(p[FEATURES + 1 :])
        cuts = p[FEATURES] + np.concatenate([[0], np.cumsum(gaps)])
        below = np.column_stack([np.zeros(len(q)), 1 / (1 + np.exp(np.clip(q[:, None] - cuts, -60, 60))), np.ones(len(q))])
        slope = below * (1 - below)
        like = np.maximum(below[rows, grades + 1] - below[rows, grades], 1e-12)
        g_q = (slope[rows, grades + 1] - slope[rows, grades]) / like / len(q)
        g_cut = np.zeros(top)
        for k in range(top):
            g_cut[k] = (np.sum((slope[:, k + 1] / like)[grades == k + 1]) - np.sum((slope[:, k + 1] / like)[grades == k])) / len(q)
        tail = np.cumsum(g_cut[::-1])[::-1]
        g = np.concatenate([np.bincount(col, x * g_q[row], minlength=FEATURES) + decay * p[:FEATURES], [tail[0]], tail[1:] * gaps])
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        p -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-9)
    cuts = p[FEATURES] + np.concatenate([[0], np.cumsum(np.exp(p[FEATURES + 1 :]))])
    return OrdinalModel(p[:FEATURES].astype(np.float32), cuts)


def train(sample: DataFrame) -> OrdinalModel:
    """Fit on ``sample`` (text, label = grade), which the caller has bounded:
    one task holds it.  With no rows the model has zero weights and a very
    low threshold, so nothing is rejected for want of ratings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if got := [b for b in batches if b.num_rows]:
            rows = pa.Table.from_batches(got)
            model = fit(rows["text"].combine_chunks(), rows["label"].to_numpy().astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array([model.weights.tobytes()]), pa.array([model.thresholds.tolist()])], names=["weights", "thresholds"]
            )

    got = in_one_task(sample).mapInArrow(run, "weights binary, thresholds array<double>").collect()
    if not got:
        return OrdinalModel(np.zeros(FEATURES, np.float32), np.array([-60.0]))
    return OrdinalModel(np.frombuffer(got[0]["weights"], np.float32), np.array(got[0]["thresholds"]))


def score(df: DataFrame, model: OrdinalModel, text: str = "text", min_grade: int = 1) -> DataFrame:
    """Add ``expected_grade`` and ``p_min_grade`` = P(grade >= min_grade).

    A null or empty text has no features and gets the latent quality 0.
    Repeated rows get equal scores; other columns pass through, and existing
    columns of the two names are replaced.
    """

    def run(texts: pa.Array) -> list:
        offsets, feats = features(texts)
        mean = sums(model.weights[feats].astype(np.float64), offsets) / np.maximum(np.diff(offsets), 1)
        tail = model.tail(mean)
        return [pa.array(tail.sum(axis=1)), pa.array(tail[:, min(min_grade, tail.shape[1]) - 1])]

    return add_columns(df, text, "expected_grade double, p_min_grade double", run)
